"""The daily schedule: load the day's hand-overs, copy both tables to their lakes and
publish the day's report from the lakes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.ingest import ingest_to_lake, read_lake, recover_late_facts
from marquee.plans.loads import load_fact_payloads, upsert_dimension_payloads
from marquee.plans.report import build_report, restate_history, write_report
from marquee.sources.tables import DIMENSION_LAKE_SCHEMA, FACT_LAKE_SCHEMA, FACT_SCHEMA


def copy_and_report(spark: SparkSession, facts: DataFrame, movies: DataFrame, revenue_lake_path: str,
                    movies_lake_path: str, execution_date: str | _dt.date, report_database: str,
                    report_table: str = "movies", database_location: str | None = None,
                    file_format: str = "parquet", undated: bool = False) -> str:
    """Copy what is new in both tables to their lakes, publish the report partition of
    ``execution_date`` from the stored files, and return the report table's name.

    ``file_format`` and ``undated`` are those of :func:`marquee.plans.ingest.ingest_to_lake`.
    """
    lakes = []
    for source, path, schema in ((facts, revenue_lake_path, FACT_LAKE_SCHEMA),
                                 (movies, movies_lake_path, DIMENSION_LAKE_SCHEMA)):
        ingest_to_lake(spark, source, path, schema, file_format=file_format, undated=undated)
        lakes.append(read_lake(spark, path, schema, file_format))
    report = build_report(*lakes, execution_date)
    return write_report(spark, report, execution_date, report_database, report_table, database_location)


def report_late_facts(spark: SparkSession, facts: DataFrame, revenue_lake_path: str, movies_lake: DataFrame,
                      run_dates: list[_dt.date], report_database: str, report_table: str = "movies",
                      database_location: str | None = None) -> DataFrame:
    """Append to the lake the facts that its copies missed, republish the past reports they change, and
    return every restated figure (see :func:`marquee.plans.report.restate_history`).

    A fact never changes reports of run dates before its own, so those are not looked at.  A second
    run finds no late facts and restates nothing.
    """
    late = recover_late_facts(spark, facts, revenue_lake_path, FACT_LAKE_SCHEMA)
    first = late.agg(F.min("crawled_date")).first()[0]
    later = [date for date in run_dates if first and date >= first]
    lake = read_lake(spark, revenue_lake_path, FACT_LAKE_SCHEMA)
    return restate_history(spark, lake, movies_lake, later, report_database, report_table, database_location)


def run_day(spark: SparkSession, payload_table: DataFrame, day: _dt.date, fact_table_path: str,
            movies: DataFrame, movies_snapshot_path: str, revenue_lake_path: str, movies_lake_path: str,
            report_database: str, report_table: str = "movies", database_location: str | None = None,
            quarantine_path: str | None = None) -> DataFrame:
    """Run one day of the schedule on the hand-overs for chart date ``day``; return the
    new snapshot of the movies, which the next day starts from.

    Repeating a day before the next one starts leaves tables, lakes and report as they
    are; it only needs a new snapshot path.
    """
    payloads = payload_table.where(F.col("logical_date") == F.lit(day))
    load_fact_payloads(spark, payloads, fact_table_path, quarantine_path)
    snapshot = upsert_dimension_payloads(spark, payloads, movies, movies_snapshot_path, quarantine_path)
    copy_and_report(spark, spark.read.schema(FACT_SCHEMA).parquet(fact_table_path), snapshot, revenue_lake_path,
                    movies_lake_path, day, report_database, report_table, database_location)
    return snapshot
