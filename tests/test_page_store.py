"""The page store: each page parsed once, with the results of parsing everything."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.operators import extract
from marquee.plans import crawl, jobs, page_store
from marquee.sources.tables import Tables

FIRST, LAST = jobs.CHART_FIRST_DAY, jobs.CHART_LAST_DAY


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


@pytest.fixture(scope="module")
def stored(spark, small_dir, tmp_path_factory):
    """The small tables' pages and a store that took them in two runs, part of them twice."""
    pages = Tables(spark, small_dir).web_pages
    store = str(tmp_path_factory.mktemp("store"))
    early = pages.where(F.col("fetched_at") < F.lit("2023-04-01").cast("timestamp_ntz"))
    assert page_store.add_pages(spark, store, early) == early.count() > 0
    assert page_store.add_pages(spark, store, pages) == pages.count() - early.count() > 0
    assert page_store.add_pages(spark, store, pages) == 0
    return pages, store


def test_page_jobs_give_the_same_from_the_store(spark, small_dir, stored):
    pages, store = stored
    kept = page_store.read_page_store(spark, store)
    facts = Tables(spark, small_dir).movie_revenue
    assert kept.charts.groupBy("page_id", "position").count().where("count > 1").isEmpty()
    raw = crawl.chart_facts_from_pages(pages, FIRST, LAST)
    jobs_of_pages = [
        extract.title_details_extract, extract.release_title_id, lambda p: crawl.chart_facts_from_pages(p, FIRST, LAST),
        lambda p: page_store.waiting_rows(p, FIRST, LAST), lambda p: crawl.movie_dimension_with_rejects(raw, p)[0],
        lambda p: crawl.recrawl_queue(facts, p, FIRST, LAST)]
    expected = [rows(job(pages)) for job in jobs_of_pages]
    assert [rows(job(kept)) for job in jobs_of_pages] == expected
    assert sum(map(bool, expected)) >= 5


def test_later_runs_do_not_parse_stored_pages(spark, stored):
    pages, store = stored
    kept = [rows(table) for table in (page_store.read_page_store(spark, store).charts, page_store.read_page_store(spark, store).titles)]
    # Were a stored page parsed again, its new body, made up here, would give another row.
    some = pages.where("status = 200").agg(F.min("page_id")).first()[0]
    ids = F.when(F.col("page_id") == some, 10**12).otherwise(F.col("page_id"))
    body = F.lit(chart((1, "$1", 1)) + '<span class="fDTGTb">New</span>')
    assert page_store.add_pages(spark, store, pages.withColumn("page_id", ids).withColumn("html", body)) == 1
    after = page_store.read_page_store(spark, store)
    assert [rows(table.where("page_id < 1000000000000")) for table in (after.charts, after.titles)] == kept


def test_changes_lead_from_run_to_run(spark, small_dir):
    """Applied in order, the changes give what parsing all pages fetched so far gives."""
    pages = Tables(spark, small_dir).web_pages
    changes = sorted(jobs.incremental_page_facts(spark, small_dir).collect(), key=lambda r: r.run_date)
    assert len({(r.run_date, r.market, r.crawled_date, r.position) for r in changes}) == len(changes)
    facts, at = {}, 0
    for day in (dt.date(2023, 2, 20), dt.date(2023, 3, 31), dt.date(2023, 4, 1), dt.date(2023, 5, 9), dt.date(2023, 7, 1)):
        while at < len(changes) and changes[at].run_date <= day:
            change, at = changes[at], at + 1
            place, fact = tuple(change)[1:4], tuple(change)[5:]
            assert (change.change == "added") == (place not in facts) and facts.get(place) != fact
            if change.change == "removed":
                assert fact == (None, None, None)
                del facts[place]
            else:
                facts[place] = fact
        known = crawl.chart_facts_from_pages(pages.where(F.to_date("fetched_at") <= F.lit(day)), FIRST, LAST)
        assert facts == {(r.market, r.crawled_date, r.position): (r.rank, r.revenue, r.id) for r in known.collect()}


CHART = "https://charts.example/date/2023-03-0{}/?area=SE-1"
RELEASE = "https://charts.example/release/rl{}/?from=day"


def chart(*titles):
    """A chart page made up for these tests: (rank, gross, release number) of each title."""
    body = "".join(f'<tr><td class="mojo-header-column">{rank}</td><td class="mojo-field-type-release">'
                   f'<a href="/release/rl{release}/?from=day">x</a></td><td class="mojo-field-type-money">{gross}</td></tr>'
                   for rank, gross, release in titles)
    return f"<table><tr><th>Rank</th></tr>{body}</table>"


def release(title):
    return f'<div class="a-box-inner"><a class="a-link-normal" href="https://titles.example/title/{title}/?ref_=x">x</a></div>'


def test_rows_wait_for_their_release_page_and_follow_refetches(spark, tmp_path):
    runs = {1: [(CHART.format(1), 200, chart((1, "$5", 1), (2, "$4", 2))), (RELEASE.format(1), 200, release("tt1"))],
            2: [(RELEASE.format(2), 200, release("tt2")), (CHART.format(1), 500, None)],
            3: [(CHART.format(1), 200, chart((1, "$6", 1), (2, "$4", 2)))],
            4: [(CHART.format(1), 200, chart((1, "$6", 1))), (RELEASE.format(1), 200, release("tt9"))],
            5: [(CHART.format(1), 200, chart((1, "$6", 1)))]}
    schema = "page_id long, url string, fetched_at timestamp_ntz, status int, html string"
    found, waiting = [], []
    for day, fetched in runs.items():
        pages = spark.createDataFrame([(10 * day + n, url, dt.datetime(2023, 3, day, n), status, body)
                                       for n, (url, status, body) in enumerate(fetched)], schema)
        for row in page_store.ingest_page_runs(spark, str(tmp_path), pages, FIRST, LAST).collect():
            found.append((row.run_date.day, row.position, row.change, row.revenue, row.id))
        kept = page_store.read_page_store(spark, str(tmp_path))
        waiting.append([row.reason for row in page_store.waiting_rows(kept, FIRST, LAST).collect()])
    assert sorted(found) == [(1, 1, "added", "5", "tt1"), (2, 2, "added", "4", "tt2"), (3, 1, "changed", "6", "tt1"),
                             (4, 1, "changed", "6", "tt9"), (4, 2, "removed", None, None)]
    assert waiting == [["release page not stored"], [], [], [], []]
