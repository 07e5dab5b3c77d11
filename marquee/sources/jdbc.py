"""Database tables over JDBC: parallel reads by date range, and bulk snapshot writes.

Reads split the table into ``num_partitions`` ranges of a date column, read by
parallel tasks; the incremental filter (``date > mark``) is a typed predicate
that Spark sends to the database with every range query.  Writes go to a new
snapshot table first, and the snapshot replaces the live table only after it
is complete, so readers never see a half-written table.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def checked_table_name(name: str) -> str:
    """A plain (optionally schema-qualified) table name; anything else raises, so a
    table name can never smuggle SQL into a query."""
    if not _IDENTIFIER.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def range_read_options(column: str, lower: _dt.date, upper: _dt.date, num_partitions: int) -> dict[str, str]:
    """Options that make Spark read ``num_partitions`` date ranges in parallel.

    The bounds only shape the ranges; rows outside them are still read (by the
    first and last range), so the result never depends on how it is split.
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    if upper < lower:
        lower, upper = upper, lower
    return {"partitionColumn": column, "lowerBound": lower.isoformat(),
            "upperBound": (upper + _dt.timedelta(days=1)).isoformat(), "numPartitions": str(num_partitions)}


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
               date_column: str | None = None, bounds: tuple[_dt.date, _dt.date] | None = None,
               num_partitions: int = 1) -> DataFrame:
    """Every row and column of a database table; with ``date_column`` and
    ``bounds``, read in ``num_partitions`` parallel date ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", checked_table_name(table))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if date_column and bounds and num_partitions > 1:
        reader = reader.options(**range_read_options(date_column, bounds[0], bounds[1], num_partitions))
    return reader.load()


def date_bounds(spark: SparkSession, url: str, table: str, date_column: str, mark: _dt.date | None = None,
                properties: dict[str, str] | None = None) -> tuple[_dt.date, _dt.date] | None:
    """The first and last date after ``mark``, answered by the database; None when there are no such rows."""
    reader = spark.read.format("jdbc").option("url", url).option("query", bounds_query(table, date_column, mark))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    first, last = reader.load().first()
    return None if first is None else (first, last)


def bounds_query(table: str, date_column: str, mark: _dt.date | None = None) -> str:
    column = checked_table_name(date_column)
    after = f" WHERE {column} > DATE '{mark.isoformat()}'" if mark else ""
    return f"SELECT MIN({column}) AS first_date, MAX({column}) AS last_date FROM {checked_table_name(table)}{after}"


def read_after(spark: SparkSession, url: str, table: str, date_column: str, mark: _dt.date | None,
               properties: dict[str, str] | None = None, bounds: tuple[_dt.date, _dt.date] | None = None,
               num_partitions: int = 1) -> DataFrame:
    """Rows strictly after ``mark`` (all rows when None), filtered in the database.  To read them in several
    ranges without ``bounds``, the database is asked for the dates that are new."""
    if num_partitions > 1 and bounds is None:
        bounds = date_bounds(spark, url, table, date_column, mark, properties)
    df = read_table(spark, url, table, properties, date_column, bounds, num_partitions)
    return df if mark is None else df.where(F.col(date_column) > F.lit(mark))


def write_snapshot(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                   column_types: str | None = None, batch_size: int = 10_000) -> str:
    """Bulk-write ``df`` to a new snapshot table ``<table>__snapshot`` (replacing
    any earlier unfinished one) and return its name; publish it with
    :func:`publish_snapshot_statements` once the write has succeeded."""
    snapshot = f"{checked_table_name(table)}__snapshot"
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", snapshot)
              .option("batchsize", str(batch_size)).mode("overwrite"))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
    return snapshot


def publish_snapshot_statements(table: str) -> list[str]:
    """SQL that swaps a finished snapshot in for the live table, if there is one (run in
    one transaction by the database's own client).  A new name has no schema: a renamed
    table stays in its own."""
    live = checked_table_name(table)
    name = live.rpartition(".")[2]
    return [f"DROP TABLE IF EXISTS {live}__previous",
            f"ALTER TABLE IF EXISTS {live} RENAME TO {name}__previous",
            f"ALTER TABLE {live}__snapshot RENAME TO {name}"]
