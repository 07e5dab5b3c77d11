"""Physical plan checks: the shapes the jobs are designed for at scale."""

import contextlib
import io
import re

from marquee.operators import charts, metrics
from marquee.plans import crawl, report
from marquee.sources.tables import Tables


def plan_text(df, mode: str | None = None) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode) if mode else df.explain()
    return out.getvalue()


def test_report_runs_without_python_and_shuffles_per_title_once(spark, mid_dir):
    t = Tables(spark, mid_dir)
    text = plan_text(report.build_report(t.revenue_lake, t.movies_lake, "2023-06-14"))
    assert not re.search(r"Python|ArrowEval|MapInPandas", text)
    fact_exchanges = re.findall(r"Exchange hashpartitioning\(market#\d+, id#\d+", text)
    assert len(fact_exchanges) == 1
    assert text.count("Subquery subquery") == 2


def test_copies_combine_before_the_shuffle(spark, mid_dir):
    t = Tables(spark, mid_dir)
    for df in (metrics.total_revenue_per_title(t.revenue_lake), metrics.latest_rank_change(t.revenue_lake)):
        text = plan_text(df)
        exchanges = [m.start() for m in re.finditer(r"Exchange hashpartitioning", text)]
        assert len(exchanges) == 2, text
        assert re.search(r"HashAggregate\(keys=\[[^]]*\], functions=\[\]\)", text[exchanges[-1]:]), text


def test_hot_title_work_is_preaggregated(spark, mid_dir):
    text = plan_text(charts.title_market_spread(Tables(spark, mid_dir).movie_revenue))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)
    assert any("market" in e for e in exchanges), exchanges
    assert "partial_count" in text


def test_page_date_range_reaches_the_scan(spark, mid_dir):
    pages = Tables(spark, mid_dir).web_pages
    text = plan_text(crawl.chart_pages_in_range(pages, "2023-06-11", "2023-06-13").select("url"))
    assert "GreaterThanOrEqual(url,https://charts.example/date/2023-06-11)" in text
    assert "LessThan(url," in text


def test_trailing_window_bounds_reach_the_scan(spark, mid_dir):
    t = Tables(spark, mid_dir)
    text = plan_text(metrics.week_revenue_per_title(t.revenue_lake, t.movies_lake), "formatted")
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(crawled_date,", text), text
    text = plan_text(charts.week_over_week_change(t.movie_revenue), "formatted")
    assert re.search(r"PushedFilters: \[[^]]*LessThanOrEqual\(crawled_date,", text), text


def test_key_checks_read_only_the_batch_dates(spark, mid_dir):
    from marquee.plans import loads as load_plan

    t = Tables(spark, mid_dir)
    text = plan_text(load_plan.fact_key_violations(t.movie_revenue, t.crawl_payloads), "formatted")
    scans = [block for block in text.split("Scan parquet")[1:] if "movie_revenue.parquet" in block.split("\n\n")[0]]
    assert scans and all("GreaterThanOrEqual(crawled_date," in block.split("\n\n")[0] for block in scans), text
