"""Backfilling chart days from stored pages into the keyed tables, and the
end-to-end run from pages to the published report.

The fact key contains the chart date, so keys of different days never
collide: loading a whole date range in one pass gives exactly what loading it
day by day in date order gives.  Dimension records are applied in write order
(by date first), which is the day-by-day order too.  One pass therefore stands
for the daily schedule, with one extraction job instead of one per day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.columns import iso_date
from marquee.operators.extract import Pages
from marquee.operators.loads import dimension_upsert, fact_append_unique
from marquee.plans import crawl
from marquee.plans.daily import copy_and_report
from marquee.plans.loads import append_facts, read_or_create
from marquee.plans.report import read_report_partition
from marquee.plans.workspace import cut_lineage
from marquee.sources.tables import DIMENSION_SCHEMA, FACT_SCHEMA


def backfill_from_pages(spark: SparkSession, pages: Pages, fact_table_path: str, movies: DataFrame,
                        movies_snapshot_path: str, start: str | _dt.date, end: str | _dt.date,
                        quarantine_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Extract the chart days ``start`` to ``end`` from stored pages, append new
    facts to the fact table and write the upserted dimension as a new snapshot.

    Returns ``(appended facts, new dimension snapshot)``.  Rerunning a day
    appends nothing and leaves the dimension as it was.
    """
    flagged = cut_lineage(crawl.flagged_chart_rows(pages, start, end))
    raw = crawl.accepted_chart_rows(flagged)
    typed, bad_rank = crawl.typed_page_facts(raw)
    existing = read_or_create(spark, fact_table_path, FACT_SCHEMA)
    appended = cut_lineage(fact_append_unique(existing, typed))

    titles = cut_lineage(crawl.flagged_title_pairs(raw, pages))
    incoming = (crawl.accepted_title_pairs(titles)
                .withColumn("crawled_date", iso_date("crawled_date")))
    snapshot = dimension_upsert(movies, incoming)

    if quarantine_path:
        crawl.rejected_chart_rows(flagged).write.mode("append").parquet(f"{quarantine_path}/chart_rows")
        bad_rank.write.mode("append").parquet(f"{quarantine_path}/fact_rows")
        crawl.rejected_title_pairs(titles).write.mode("append").parquet(f"{quarantine_path}/titles")
    append_facts(appended, fact_table_path)
    snapshot.write.mode("errorifexists").parquet(movies_snapshot_path)
    return appended, spark.read.schema(DIMENSION_SCHEMA).parquet(movies_snapshot_path)


def backfill_missing_movies(spark: SparkSession, facts: DataFrame, movies_path: str, pages: Pages,
                            quarantine_path: str | None = None) -> DataFrame:
    """Add to the movies table at ``movies_path`` the charted titles that it lacks,
    read from their stored title pages, and return the added rows.

    Stored movies never change.  Titles without a page, or whose page lacks the title or the
    director, go to the quarantine with a reason.  A rerun adds nothing.
    """
    movies = spark.read.schema(DIMENSION_SCHEMA).parquet(movies_path)
    flagged = cut_lineage(crawl.flagged_missing_movies(facts, movies, pages))
    if quarantine_path:
        crawl.rejected_title_pairs(flagged).write.mode("append").parquet(quarantine_path)
    added = crawl.accepted_title_pairs(flagged)
    added.write.mode("append").parquet(movies_path)
    return added


def pages_to_report(spark: SparkSession, pages: Pages, fact_table_path: str, movies: DataFrame,
                    workspace: str, revenue_lake_path: str, movies_lake_path: str,
                    start: str | _dt.date, end: str | _dt.date, execution_date: str | _dt.date,
                    report_database: str, report_table: str = "movies") -> DataFrame:
    """Backfill ``start``..``end`` from pages, copy both tables into their lakes
    and publish the report partition of ``execution_date``; return that partition."""
    _, snapshot = backfill_from_pages(spark, pages, fact_table_path, movies, f"{workspace}/movies",
                                      start, end, quarantine_path=f"{workspace}/quarantine")
    facts = spark.read.schema(FACT_SCHEMA).parquet(fact_table_path)
    name = copy_and_report(spark, facts, snapshot, revenue_lake_path, movies_lake_path, execution_date,
                           report_database, report_table, f"{workspace}/reports.db")
    return read_report_partition(spark, name, execution_date)
