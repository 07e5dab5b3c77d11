"""Schemas of the stored tables and readers for a folder of Parquet tables.

A folder holds one ``<name>.parquet`` entry per table (a file or a directory of
part files, optionally partitioned by ``year/month/day``).  Reading always goes
through an explicit schema, so a missing or retyped column fails at once instead
of surfacing as wrong numbers later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FACT_COLUMNS = ["rank", "revenue", "crawled_date", "id", "market"]
DIMENSION_COLUMNS = ["title", "movie_id", "url", "director", "crawled_date"]
PARTITION_COLUMNS = ["year", "month", "day"]

FACT_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("revenue", T.StringType()),
    T.StructField("crawled_date", T.DateType()),
    T.StructField("id", T.StringType()),
    T.StructField("market", T.StringType()),
])

DIMENSION_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("director", T.StringType()),
    T.StructField("crawled_date", T.DateType()),
])

_PARTS = [T.StructField(c, T.IntegerType()) for c in PARTITION_COLUMNS]

FACT_LAKE_SCHEMA = T.StructType(FACT_SCHEMA.fields + _PARTS)
DIMENSION_LAKE_SCHEMA = T.StructType(DIMENSION_SCHEMA.fields + _PARTS)

WEB_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

CRAWL_PAYLOADS_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("dag_id", T.StringType()),
    T.StructField("task_id", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("logical_date", T.DateType()),
    T.StructField("try_number", T.IntegerType()),
    T.StructField("pushed_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("market", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("total_revenue", T.LongType()),
    T.StructField("week_revenue", T.LongType()),
    T.StructField("rank_change", T.IntegerType()),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
])

SCHEMAS = {
    "movie_revenue": FACT_SCHEMA,
    "movies": DIMENSION_SCHEMA,
    "revenue_lake": FACT_LAKE_SCHEMA,
    "movies_lake": DIMENSION_LAKE_SCHEMA,
    "web_pages": WEB_PAGES_SCHEMA,
    "crawl_payloads": CRAWL_PAYLOADS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, partition_by: list[str] | None = None,
                 location: str | None = None, file_format: str = "parquet") -> str:
    """Create catalog table ``name`` with ``schema`` if it does not exist yet
    (optionally partitioned, optionally over an existing folder); return ``name``."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {file_format}{parts}{where}")
    return name
