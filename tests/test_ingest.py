"""Lake ingestion guarantees on small rows built here."""

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from marquee.functions.columns import date_partition_columns
from marquee.plans import ingest
from marquee.sources.tables import FACT_LAKE_SCHEMA, FACT_SCHEMA


def _facts(spark, days):
    rows = [(r, f"{r * 1000:,}", dt.date(2023, 6, d), f"tt{r:02d}", m)
            for d in days for r in (1, 2, 3) for m in ("SE-000001", "BR-000002")]
    rows.append((None, "", dt.date(2023, 6, days[-1]), "tt99", "SE-000001"))
    return spark.createDataFrame(rows, FACT_SCHEMA)


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _lake_rows(spark, path):
    return sorted((tuple(r) for r in ingest.read_lake(spark, path, FACT_LAKE_SCHEMA)
                   .select(*FACT_LAKE_SCHEMA.names).collect()), key=_key)


def _expected(source):
    return sorted((tuple(r) for r in source.withColumns(date_partition_columns("crawled_date")).collect()), key=_key)


def test_full_copy_then_nothing_on_rerun(spark):
    lake = os.path.join(tempfile.mkdtemp(), "lake")
    source = _facts(spark, [1, 2, 3])
    first = ingest.ingest_to_lake(spark, source, lake, FACT_LAKE_SCHEMA)
    assert first.count() == source.count()
    assert ingest.ingest_to_lake(spark, source, lake, FACT_LAKE_SCHEMA).count() == 0
    assert _lake_rows(spark, lake) == _expected(source)
    for day in (1, 2, 3):
        assert len(glob.glob(f"{lake}/year=2023/month=6/day={day}/*.parquet")) == 1


def test_only_rows_after_the_mark_are_copied(spark):
    lake = os.path.join(tempfile.mkdtemp(), "lake")
    ingest.ingest_to_lake(spark, _facts(spark, [1, 2]), lake, FACT_LAKE_SCHEMA)
    late_and_new = _facts(spark, [2, 3])
    copied = ingest.ingest_to_lake(spark, late_and_new, lake, FACT_LAKE_SCHEMA)
    assert {r.crawled_date for r in copied.collect()} == {dt.date(2023, 6, 3)}


def test_restart_after_a_stopped_run_completes_it(spark):
    lake = os.path.join(tempfile.mkdtemp(), "lake")
    source = _facts(spark, [1, 2, 3, 4])
    ingest.ingest_to_lake(spark, source.where(F.col("crawled_date") == dt.date(2023, 6, 1)), lake, FACT_LAKE_SCHEMA)
    # A run that logged its intent (copy after June 1) and then stopped after
    # writing only part of June 3.
    ingest._log(spark, lake, "stopped-run", "started", dt.date(2023, 6, 1))
    partial = (source.where(F.col("crawled_date") == dt.date(2023, 6, 3)).limit(2)
               .withColumns(date_partition_columns("crawled_date")))
    ingest.write_partitions(partial, lake, replace=False)
    ingest.ingest_to_lake(spark, source, lake, FACT_LAKE_SCHEMA)
    assert _lake_rows(spark, lake) == _expected(source)
    assert ingest.ingest_to_lake(spark, source, lake, FACT_LAKE_SCHEMA).count() == 0


def test_restarted_csv_copy_keeps_undated_and_repeated_rows(spark):
    lake = os.path.join(tempfile.mkdtemp(), "lake")
    undated, repeated = (1, "", None, "tt01", "M"), (2, " a\r\nb ", dt.date(2023, 6, 1), "tt02", "M")
    source = spark.createDataFrame([undated, repeated, repeated], FACT_SCHEMA)
    ingest._log(spark, lake, "stopped-run", "started", None)
    written = spark.createDataFrame([repeated], FACT_SCHEMA).withColumns(date_partition_columns("crawled_date"))
    ingest.write_partitions(written, lake, "csv")
    for _ in range(2):  # the second run finds nothing to copy
        ingest.ingest_to_lake(spark, source, lake, FACT_LAKE_SCHEMA, file_format="csv", undated=True)
        stored = ingest.read_lake(spark, lake, FACT_LAKE_SCHEMA, "csv").select(*FACT_SCHEMA.names).collect()
        assert sorted((tuple(r) for r in stored), key=_key) == [(1, None, None, "tt01", "M"), repeated, repeated]


def test_undated_rows_alone_are_copied_once(spark):
    lake = os.path.join(tempfile.mkdtemp(), "lake")
    source = spark.createDataFrame([(1, "5", None, "tt01", "M")], FACT_SCHEMA)
    assert [ingest.ingest_to_lake(spark, source, lake, FACT_LAKE_SCHEMA, undated=True).count() for _ in range(2)] == [1, 0]


def test_csv_lake_keeps_awkward_text(spark):
    path = os.path.join(tempfile.mkdtemp(), "csv")
    rows = [(5, ' a, "quoted"\nline ', dt.date(2023, 6, 1), "tt01", "Ünï"), (None, "", dt.date(2023, 6, 2), "tt02", "M")]
    lake = spark.createDataFrame(rows, FACT_SCHEMA).withColumns(date_partition_columns("crawled_date"))
    back = sorted((tuple(r) for r in ingest.csv_roundtrip(spark, lake, path, FACT_LAKE_SCHEMA)
                   .select(*FACT_LAKE_SCHEMA.names).collect()), key=_key)
    assert back == [(5, ' a, "quoted"\nline ', dt.date(2023, 6, 1), "tt01", "Ünï", 2023, 6, 1),
                    (None, None, dt.date(2023, 6, 2), "tt02", "M", 2023, 6, 2)]


def test_compaction_is_published_by_replacing_one_view(spark, small_dir):
    from marquee.sources.tables import read_table
    from marquee.plans.workspace import run_suffix

    work = tempfile.mkdtemp(prefix="compact-")
    lake = read_table(spark, small_dir, "revenue_lake")
    lake.write.partitionBy("year", "month", "day").parquet(os.path.join(work, "lake"))
    table = ingest.publish_lake(spark, f"lake_{run_suffix(work)}", os.path.join(work, "lake"))
    before = spark.table(table).count()
    ingest.compact_lake(spark, spark.table(table), os.path.join(work, "lake_compacted"))
    assert spark.table(table).count() == before
    ingest.publish_lake(spark, table, os.path.join(work, "lake_compacted"))
    assert spark.table(table).count() == lake.distinct().count() < before
    assert len(glob.glob(os.path.join(work, "lake_compacted", "year=*", "month=*", "day=*", "*.parquet"))) == \
        lake.select("year", "month", "day").distinct().count()
