"""The crawl's to-do list and the repair of missing movies, on small pages made up for the tests."""

import datetime as dt
import tempfile

from marquee.plans import backfill, crawl
from marquee.sources.tables import DIMENSION_SCHEMA, FACT_SCHEMA, WEB_PAGES_SCHEMA

DAY = dt.date(2023, 6, 1)


def stored(spark, *fetches):
    rows = [(n, url, dt.datetime(2023, 6, 2, n), status, body) for n, (url, status, body) in enumerate(fetches, 1)]
    return spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp_ntz, status int, html string") \
        .select(*WEB_PAGES_SCHEMA.names)


def test_recrawl_queue_lists_charts_never_fetched(spark):
    facts = spark.createDataFrame([(1, "5", DAY, "tt1", "A"), (1, "5", DAY, "tt1", "B")], FACT_SCHEMA)
    chart = "https://charts.example/date/2023-06-01/?area="
    pages = stored(spark, (f"{chart}A", 500, None), (f"{chart}A", 404, None), (f"{chart}B", 200, "<table></table>"),
                   (f"{chart}B", 500, None))
    rows = [tuple(row) for row in crawl.recrawl_queue(facts, pages, DAY, DAY).collect()]
    assert rows == [("chart", f"{chart}A", 2, 404, None)]


def test_a_movie_without_a_page_is_quarantined(spark):
    facts = spark.createDataFrame([(1, "5", DAY, "tt1", "A"), (1, "5", DAY, "tt2", "A")], FACT_SCHEMA)
    run = tempfile.mkdtemp(prefix="marquee-movies-")
    spark.createDataFrame([(None, "tt1", None, None, None)], DIMENSION_SCHEMA).write.parquet(f"{run}/movies")
    pages = stored(spark, ("https://titles.example/title/tt2/", 404, None))
    added = backfill.backfill_missing_movies(spark, facts, f"{run}/movies", pages, f"{run}/quarantine")
    assert added.count() == 0 and spark.read.parquet(f"{run}/movies").count() == 1
    assert [tuple(row) for row in spark.read.parquet(f"{run}/quarantine").collect()] == [
        ("tt2", DAY, "title page not stored")]


def test_comparing_facts_with_pages_stores_no_rows(spark, monkeypatch):
    monkeypatch.setattr(crawl, "cut_lineage", None)  # storing rows would fail
    facts = spark.createDataFrame([(1, "5", DAY, "tt1", "A")], FACT_SCHEMA)
    pages = stored(spark, ("https://charts.example/date/2023-06-01/?area=A", 200, "<table></table>"))
    rows = [tuple(row) for row in crawl.facts_vs_pages_diff(facts, pages, DAY, DAY).collect()]
    assert rows == [(DAY, "tt1", "A", True, False, 1, None, "5", None)]
