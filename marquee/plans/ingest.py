"""Copying tables into the date-partitioned lake, and maintaining the lake.

A lake is a folder partitioned by integer ``year/month/day`` of the row's date.
Ingestion is incremental: only rows strictly after the lake's high-water mark
(its greatest date) are copied, and one run writes one file per date partition.

Restarts: a run records its intent (the mark it copies after) in a small log
under the lake's ``_ingest_log`` folder before writing, and its completion
afterwards.  A run that finds an unfinished intent resumes from that intent's
mark and appends only the rows the lake does not hold yet (the source's rows after
that mark less the lake's, each copy counted).  Rows a stopped run already wrote are therefore
kept, nothing is deleted, and no row is lost or copied twice.  Folders starting
with ``_`` are invisible to Spark's readers, so the log never shows up as lake
rows.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.columns import date_partition_columns
from marquee.operators.audits import late_fact_recovery
from marquee.operators.loads import incremental_select
from marquee.plans.workspace import cut_lineage
from marquee.sources.tables import PARTITION_COLUMNS

LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("after", T.DateType()),
    T.StructField("at", T.TimestampNTZType()),
])

_DATE_FOLDER = re.compile(r"/year=(\d+)/month=(\d+)/day=(\d+)/[^/]*$")

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "emptyValue": "", "nullValue": ""}


def read_lake(spark: SparkSession, path: str, schema: T.StructType, file_format: str = "parquet") -> DataFrame | None:
    """The lake at ``path`` read with ``schema`` (partition columns included), or
    None when the folder does not exist."""
    reader = spark.read.schema(schema).format(file_format)
    if file_format == "csv":
        reader = reader.options(**CSV_OPTIONS)
    try:
        df = reader.load(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def collect_mark(lake: DataFrame | None, date_col: str = "crawled_date") -> _dt.date | None:
    """The lake's greatest date as a Python value (None for a missing or empty
    lake).  One value crosses to the driver, so the source filter can be a
    literal that reaches the source scan (or a database query).

    Rows lie in the folder of their date, so the file listing names the newest one and only
    its files are opened."""
    if lake is None:
        return None
    folders = {tuple(map(int, found.groups())) for found in map(_DATE_FOLDER.search, lake.inputFiles()) if found}
    for folder in sorted(folders, reverse=True):
        on_date = [F.col(name) == value for name, value in zip(PARTITION_COLUMNS, folder)]
        mark = lake.where(on_date[0] & on_date[1] & on_date[2]).agg(F.max(date_col)).first()[0]
        if mark is not None:
            return mark
    return None if folders else lake.agg(F.max(date_col)).first()[0]


def _log_path(lake_path: str) -> str:
    return f"{lake_path.rstrip('/')}/_ingest_log"


def _unfinished_runs(spark: SparkSession, lake_path: str) -> tuple[list[str], _dt.date | None]:
    """Runs that logged their intent but not their completion, and the earliest
    mark among them (the log holds a few rows per run, so it is read whole)."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(_log_path(lake_path))
        log.schema
    except AnalysisException:
        return [], None
    runs = (log.groupBy("run_id").agg(F.max(F.when(F.col("state") == "finished", 1)).alias("done"),
                                      F.min("after").alias("after"),
                                      F.count(F.when(F.col("state") == "started", 1)).alias("started"))
            .where(F.col("done").isNull() & (F.col("started") > 0))
            .orderBy("run_id").collect())
    afters = [r["after"] for r in runs]
    earliest = None if not runs or any(a is None for a in afters) else min(afters)
    return [r["run_id"] for r in runs], earliest


def next_mark(spark: SparkSession, lake_path: str, lake_schema: T.StructType, date_col: str = "crawled_date",
              file_format: str = "parquet") -> _dt.date | None:
    """The date after which the next ingestion copies: the lake's mark, or that of a run that was stopped."""
    unfinished, resume_after = _unfinished_runs(spark, lake_path)
    return resume_after if unfinished else collect_mark(read_lake(spark, lake_path, lake_schema, file_format), date_col)


def _log(spark: SparkSession, lake_path: str, run_id: str, state: str, after: _dt.date | None) -> None:
    spark.createDataFrame([(run_id, state, after, _dt.datetime.now(_dt.UTC).replace(tzinfo=None))], LOG_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(_log_path(lake_path))


def write_partitions(rows: DataFrame, lake_path: str, file_format: str = "parquet",
                     files_per_date: int = 1, replace: bool = False, compression: str = "snappy") -> None:
    """Write ``rows`` under ``year/month/day`` partitions of the lake.

    Rows are shuffled so each date partition is written by ``files_per_date``
    tasks (one file each).  Files are only added.  ``replace=True`` is for
    callers that own the lake and want the date partitions present in ``rows``
    replaced (every other partition is kept).
    """
    keys = [F.col(c) for c in PARTITION_COLUMNS]
    if files_per_date > 1:
        keys.append(F.pmod(F.xxhash64(*rows.columns), F.lit(files_per_date)))
    writer = (rows.repartition(*keys).write.partitionBy(*PARTITION_COLUMNS).format(file_format)
              .option("partitionOverwriteMode", "dynamic")
              .mode("overwrite" if replace else "append"))
    if file_format == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer = writer.option("compression", compression)
    writer.save(lake_path)


def ingest_to_lake(spark: SparkSession, source: DataFrame, lake_path: str, lake_schema: T.StructType,
                   date_col: str = "crawled_date", file_format: str = "parquet",
                   files_per_date: int = 1, undated: bool = False) -> DataFrame:
    """Copy the source rows newer than the lake's mark into the lake and return
    them (all of them when the lake is missing or empty).  Rows with a NULL date
    are only copied with ``undated``, and only into a lake that has no dated rows yet.  A rerun
    after success copies nothing; a rerun after a stopped run completes that run's copy and
    returns the rows it added.  Repeated source rows are copied as often as they occur."""
    unfinished, resume_after = _unfinished_runs(spark, lake_path)
    lake = read_lake(spark, lake_path, lake_schema, file_format)
    mark = resume_after if unfinished else collect_mark(lake, date_col)
    run_id = uuid.uuid4().hex
    rows = incremental_select(source, mark, date_col).withColumns(date_partition_columns(date_col))
    if not undated:
        rows = rows.where(F.col(date_col).isNotNull())
    resumed = lake is not None and (bool(unfinished) or mark is None)
    if resumed:
        written = incremental_select(lake, mark, date_col).select(*rows.columns)
        rows = cut_lineage(_as_stored(rows, file_format).exceptAll(written))
    _log(spark, lake_path, run_id, "started", mark)
    write_partitions(rows, lake_path, file_format, files_per_date)
    for finished in [*unfinished, run_id]:
        _log(spark, lake_path, finished, "finished", mark)
    if resumed:
        return rows
    # Everything past the mark was written just now, so it is read back from the lake.
    lake = read_lake(spark, lake_path, lake_schema, file_format)
    return rows.limit(0) if lake is None else incremental_select(lake, mark, date_col).select(*rows.columns)


def _as_stored(rows: DataFrame, file_format: str) -> DataFrame:
    """Rows as the lake gives them back: CSV files do not tell empty text from NULL."""
    if file_format != "csv":
        return rows
    return rows.withColumns({field.name: F.nullif(F.col(field.name), F.lit(""))
                             for field in rows.schema if field.dataType == T.StringType()})


def append_to_lake(spark: SparkSession, rows: DataFrame, lake_path: str, file_format: str = "parquet") -> None:
    """Append rows that carry ``year, month, day`` to their date partitions."""
    write_partitions(rows, lake_path, file_format, replace=False)


def recover_late_facts(spark: SparkSession, source: DataFrame, lake_path: str, lake_schema: T.StructType) -> DataFrame:
    """Append to the lake the source facts dated on or before its mark whose key
    it lacks, and return them.  Afterwards the lake holds every source key up
    to the mark."""
    lake = read_lake(spark, lake_path, lake_schema)
    rows = cut_lineage(late_fact_recovery(source, lake))
    append_to_lake(spark, rows, lake_path)
    return rows


def partition_inventory(lake: DataFrame) -> DataFrame:
    """Files, rows and repeated rows of every date partition of a stored lake.

    Many files for few rows ask for compaction; repeated rows show a day that was appended
    twice.  A repeated row equals another one in every column.  Files without rows do not count.
    """
    files = (lake.groupBy(*PARTITION_COLUMNS, F.col("_metadata.file_path").alias("file"))
             .agg(F.count(F.lit(1)).alias("rows"))
             .groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows")))
    different = lake.distinct().groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("different"))
    return (files.join(different, PARTITION_COLUMNS)
            .select(*PARTITION_COLUMNS, "files", "rows", (F.col("rows") - F.col("different")).alias("repeated")))


def compact_lake(spark: SparkSession, lake: DataFrame, new_path: str) -> DataFrame:
    """Write a compacted copy of the lake at ``new_path``: each distinct row once,
    one file per date partition.  The old files are left as they were, so
    readers keep a consistent view until :func:`publish_lake` points them at the new folder."""
    distinct = lake.dropDuplicates()
    distinct.repartition(*PARTITION_COLUMNS).write.partitionBy(*PARTITION_COLUMNS) \
        .mode("errorifexists").parquet(new_path)
    return spark.read.schema(lake.schema).parquet(new_path)


def publish_lake(spark: SparkSession, name: str, path: str) -> str:
    """Make view ``name`` show the lake folder ``path``, and return the name.

    Replacing the view is one change in the catalog, whatever the number of
    partitions, so readers see the old files or the new ones, never a mix.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return name


def csv_roundtrip(spark: SparkSession, lake: DataFrame, path: str, schema: T.StructType,
                  compression: str = "snappy") -> DataFrame:
    """Write a lake as headered, compressed CSV under ``year/month/day`` folders
    and read it back with ``schema``.  Commas, quotes, newlines, surrounding
    spaces and Unicode survive; empty text reads back as NULL."""
    write_partitions(lake, path, file_format="csv", replace=False, compression=compression)
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
