"""Extraction from stored pages, on small hand-made pages (made up for this test)."""

import datetime as dt
import itertools

import pyarrow as pa
import pytest

from marquee.functions import html as H
from marquee.operators import extract
from marquee.plans import backfill, crawl
from marquee.sources.tables import DIMENSION_SCHEMA, FACT_SCHEMA, WEB_PAGES_SCHEMA

CHART = "https://charts.example/date/2023-06-13/?area=BR-000001"
CHART_HEADER_ONLY = "https://charts.example/date/2023-06-13/?area=SE-000002"
REL1 = "https://charts.example/release/rl01/?from=day"
REL2 = "https://charts.example/release/rl02/?from=day"
TITLE1 = "https://titles.example/title/tt01/"
TITLE2 = "https://titles.example/title/tt02/"

CHART_HTML = """<html><head><script>var s = "</p><tr>";</script></head><body>
<table><tr><th>Rank</th><th>Release</th><th>Daily</th></tr>
<tr><td class="right mojo-header-column">1</td>
<td class="mojo-field-type-release"><a href="/release/rl01/?from=day">Amber &amp; Co</a></td>
<td class="mojo-field-type-money wide">R$4,000</td><td class="mojo-field-type-money">R$10,000</td></tr>
<tr><td class="mojo-header-column">2</td>
<td class="mojo-field-type-release"><a href="/release/rl02/?from=day">Blue</a></td>
<td class="mojo-field-type-money">-</td></tr>
<tr><td class="mojo-header-column">3</td>
<td class="mojo-field-type-release"><a href="/release/rl03/?from=day">Lost</a></td></tr>
<tr><td class="Mojo-Header-Column">4</td>
<td class="mojo-field-type-release"><a href="/release/rl01/?from=day">x</a></td>
<td class="mojo-field-type-money">R$1</td></tr>
</table></body></html>"""

RELEASE1_HTML = """<a class="a-link-normal" href="https://titles.example/title/tt99/">decoy</a>
<div class="a-box-inner"><div>nested <p>unclosed</div>
<a class="a-link-normal" href="https://titles.example/title/tt01/?ref_=rl">Title</a></div>"""
RELEASE2_HTML = """<div class="a-box-inner"><a class="a-link-normal" href="/short">x</a></div>
<div class="a-box-inner"><a class="a-link-normal" href="https://titles.example/title/tt02/">y</a></div>"""

TITLE1_HTML = """<script>window.q = "<span class='fDTGTb'>no</span>";</script>
<span class="hero fDTGTb">Amber&#39;s <b>Road</b> &amp; Back</span>
<a class="ipc-metadata-list-item__list-content-item">decoy</a>
<a class="ipc-metadata-list-item__list-content-item ipc-metadata-list-item__list-content-item--link extra">extra</a>
<a class="ipc-metadata-list-item__list-content-item ipc-metadata-list-item__list-content-item--link">Pat O'Hara</a>
<a class="ipc-metadata-list-item__list-content-item ipc-metadata-list-item__list-content-item--link">Second</a>"""
TITLE2_HTML = """<p>plot<p>more <span class="fDTGTb">Say "Hi" 東京</span>"""


def _pages(spark):
    t0 = dt.datetime(2023, 6, 14, 0, 0, 0)
    rows = [
        (1, CHART, t0, 503, "<html>Service Unavailable</html>"),
        (2, CHART, t0 + dt.timedelta(hours=1), 200, CHART_HTML),
        (3, CHART_HEADER_ONLY, t0, 200, "<table><tr><th>Rank</th></tr></table>"),
        (4, REL1, t0, 200, RELEASE1_HTML),
        (5, REL2, t0, 200, "<div>old body</div>"),
        (6, REL2, t0 + dt.timedelta(days=2), 200, RELEASE2_HTML),
        (7, TITLE1, t0, 200, TITLE1_HTML),
        (8, TITLE2, t0, 200, TITLE2_HTML),
    ]
    return spark.createDataFrame(rows, WEB_PAGES_SCHEMA)


def test_parser_rules():
    root = H.parse("<div class='a b'><p>x<p>y</div><b>z</b><script>'</div>'</script>")
    div = root.find("div", H.has_class("a"))
    assert div is not None and div.text() == "xy"
    assert root.find("div", H.has_class("a b")) is div
    assert root.find("div", H.has_class("b a")) is None
    assert root.text() == "xyz"


def tree(element):
    """Tags, attributes and joined texts of an element tree."""
    parts = []
    for child in element.children:
        if isinstance(child, str) and parts and isinstance(parts[-1], str):
            parts[-1] += child
        else:
            parts.append(child if isinstance(child, str) else tree(child))
    return element.tag, element.attrs, parts


# Made up for the test, some of it broken on purpose.
MARKUP = ["text &amp; more", "<td class='a b' x>", "<a href=\"?a=1&amp;b=2&copy=3\">", "</a>", "</td>", "<br/>", "<br>", "</div>", "<div hidden>",
          "<!-- <td> -->", "<script>if (a<b) '<td>'</script>", "<title>a &lt; b</title>", "<P CLASS=x>", "<", "a < b", "<!-->", "<script>"]


def test_plain_markup_gives_the_same_tree_as_the_standard_parser():
    for page in map("".join, itertools.product(MARKUP, repeat=3)):
        assert tree(H.parse(page)) == tree(H._parse_any(page)), page


def test_complete_rows_are_read_without_the_standard_parser(monkeypatch):
    row = ('<tr><td class="x mojo-header-column">{}</td><td class="mojo-field-type-release"><a href="/release/{}/">A</a></td>'
           '<td class="mojo-field-type-money">$1&amp;</td><td class="mojo-field-type-money">$9</td></tr>')
    page = f"<html><!-- {row} --><p>Charts<table><tr><th>Rank</th></tr>{row.format(1, 'r1')}\n{row.format(2, 'r2')}</table></html>"
    monkeypatch.setattr(H, "_parse_any", None)
    assert H.chart_rows(page) == [(1, "1", "$1&", "/release/r1/"), (2, "2", "$1&", "/release/r2/")]


def test_cells_of_plain_rows_need_no_tree(monkeypatch):
    """Made-up rows: a cell without text, one without a link, and an escaped link."""
    rows = [("1", "<a href='/r/?a=1&amp;b=2'>A</a>", "$1&lt;"), ("", "<b>none</b>", "")]
    page = "<table><tr><th>Rank</th></tr>" + "".join(
        f'<tr><td class="mojo-header-column">{rank}</td><td class="mojo-field-type-release">{release}</td>'
        f'<td class="mojo-field-type-money">{money}</td></tr>' for rank, release, money in rows) + "</table>"
    monkeypatch.setattr(H, "_parse_plain", None)
    assert H.chart_rows(page) == [(1, "1", "$1<", "/r/?a=1&b=2"), (2, "", "", None)]


def test_pages_are_parsed_in_arrow_batches():
    """Made-up pages, one without rows; a batch without pages gives no rows."""
    page = '<table><tr></tr><tr><td class="mojo-header-column">7</td></tr><tr></tr></table>'
    pages = pa.record_batch([pa.array([1, 2, 3]), pa.array(["a", "b", "c"]), pa.array([page, None, page])], ["page_id", "url", "html"])
    found = list(extract._chart_batches(iter([pages, pages.slice(0, 0)])))
    assert [list(row.values()) for row in found[0].to_pylist()] == [
        [1, "a", 1, "7", None, None], [1, "a", 2, None, None, None], [3, "c", 1, "7", None, None], [3, "c", 2, None, None, None]]
    assert found[1].num_rows == 0


def test_chart_pages_in_range_have_a_real_date(spark):
    """Made-up urls: the days around the range, a date that does not exist, and text after the date."""
    days = ["2023-02-26", "2023-02-27", "2023-02-28", "2023-02-29", "2023-03-01", "2023-03-02", "2023-02-28x", "2023-02-2/8"]
    urls = spark.createDataFrame([(f"https://charts.example/date/{day}/?area=A",) for day in days], "url string")
    kept = crawl.chart_pages_in_range(urls, "2023-02-27", "2023-03-01").select(crawl.dated_page_day("url")).collect()
    assert sorted(row[0] for row in kept) == ["2023-02-27", "2023-02-28", "2023-03-01"]


def test_chart_rows(spark):
    got = sorted(tuple(r) for r in extract.chart_row_extract(_pages(spark)).collect())
    assert got == [
        (CHART, 1, "1", "R$4,000", "/release/rl01/?from=day"),
        (CHART, 2, "2", "-", "/release/rl02/?from=day"),
        (CHART, 3, "3", None, "/release/rl03/?from=day"),
        (CHART, 4, None, "R$1", "/release/rl01/?from=day"),
    ]


def test_release_ids_use_the_latest_fetch(spark):
    got = sorted(tuple(r) for r in extract.release_title_id(_pages(spark)).collect())
    assert got == [(REL1, "https://titles.example/title/tt01/?ref_=rl", "tt01"), (REL2, "/short", None)]


def test_title_details(spark):
    got = sorted(tuple(r) for r in extract.title_details_extract(_pages(spark)).collect())
    assert got == [(TITLE1, "Ambers Road & Back", "Pat OHara"), (TITLE2, 'Say "Hi" 東京', None)]


def test_chart_facts_and_rejects(spark):
    accepted, rejected = crawl.chart_facts_with_rejects(_pages(spark), "2023-06-01", "2023-06-13")
    assert sorted(tuple(r) for r in accepted.collect()) == [
        ("BR-000001", "2023-06-13", 1, "1", "$4,000", "tt01")]
    assert sorted(tuple(r) for r in rejected.collect()) == [
        (CHART, 2, "no title id on release page"),
        (CHART, 3, "missing money cell"),
        (CHART, 4, "missing rank cell"),
    ]


def test_dimension_from_pages_and_rejects(spark):
    pages = _pages(spark)
    facts = spark.createDataFrame([("M", "2023-06-13", 1, "1", "5", "tt01"), ("M", "2023-06-13", 2, "2", "5", "tt02"),
                                   ("N", "2023-06-13", 1, "1", "5", "tt01"), ("M", "2023-06-13", 3, "3", "5", "tt03")],
                                  "market string, crawled_date string, position int, rank string, revenue string, id string")
    accepted, rejected = crawl.movie_dimension_with_rejects(facts, pages)
    assert sorted(tuple(r) for r in accepted.collect()) == [
        ("Ambers Road & Back", "tt01", TITLE1, "Pat OHara", "2023-06-13")]
    assert sorted(tuple(r) for r in rejected.collect()) == [
        ("tt02", "2023-06-13", "no director link on page"), ("tt03", "2023-06-13", "title page not stored")]


@pytest.mark.parametrize("folder", ["mid_dir"])
def test_pages_agree_with_stored_facts_mostly(spark, request, folder):
    from marquee.plans import jobs
    path = request.getfixturevalue(folder)
    diff = jobs.facts_vs_pages_diff(spark, path).count()
    stored = jobs.revenue_amount_parse(spark, path).count()
    assert diff < 0.02 * stored


def test_drift_lists_movies_that_differ_from_their_page(spark):
    day = dt.date(2023, 6, 10)
    movies = spark.createDataFrame([("Ambers Road & Back", "tt01", TITLE1, "pat ohara", day),
                                    ('Say "Hi" 東京', "tt02", TITLE2, None, day),
                                    ("No Page", "tt03", "https://titles.example/title/tt03/", None, day)], DIMENSION_SCHEMA)
    same = movies.replace("pat ohara", "Pat OHara")
    assert [tuple(r) for r in crawl.dimension_title_drift(movies, _pages(spark)).collect()] == [
        ("tt01", "Ambers Road & Back", "Ambers Road & Back", "pat ohara", "Pat OHara")]
    assert crawl.dimension_title_drift(same, _pages(spark)).count() == 0


def test_differences_between_stored_facts_and_pages(spark):
    day, market = dt.date(2023, 6, 13), "BR-000001"
    other = (2, "5", day, "tt02", market)
    outside = (1, "7", dt.date(2023, 6, 14), "tt01", market)

    def diff(*facts):
        found = crawl.facts_vs_pages_diff(spark.createDataFrame(facts, FACT_SCHEMA), _pages(spark), "2023-06-01", "2023-06-13")
        columns = ["id", "in_table", "in_pages", "table_rank", "page_rank", "table_revenue", "page_revenue"]
        return sorted(tuple(r) for r in found.select(*columns).collect())

    assert diff((1, "$4,000", day, "tt01", market), outside) == []
    assert diff((1, "4,000", day, "tt01", market), other) == [
        ("tt01", True, True, 1, 1, "4,000", "$4,000"), ("tt02", True, False, 2, None, "5", None)]
    assert diff(outside) == [("tt01", False, True, None, 1, None, "$4,000")]


def test_from_pages_to_the_report(spark, tmp_path):
    """One charted title: stored once before at rank 3, found on the pages at rank 1."""
    before = (3, "1,000", dt.date(2023, 6, 10), "tt01", "BR-000001")
    spark.createDataFrame([before], FACT_SCHEMA).write.parquet(f"{tmp_path}/facts")
    report = backfill.pages_to_report(
        spark, _pages(spark), f"{tmp_path}/facts", spark.createDataFrame([], DIMENSION_SCHEMA), f"{tmp_path}/work",
        f"{tmp_path}/revenue_lake", f"{tmp_path}/movies_lake", "2023-06-11", "2023-06-13", "2023-06-14", "from_pages")
    # The leftover currency sign makes the new amount unreadable, so only the stored one counts.
    assert [tuple(r) for r in report.collect()] == [
        ("BR-000001", "tt01", "Ambers Road & Back", 1000, 1000, 2, "2023", "06", "14")]
