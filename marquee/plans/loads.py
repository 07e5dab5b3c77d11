"""Load jobs: hand-over payloads into the keyed fact table and the movie dimension.

The fact table is a folder of Parquet files; a load appends new files to it.
The dimension is written as a complete new snapshot folder, because a file
table cannot be rewritten while it is being read.  Rejected payloads and
records go to a quarantine folder with a reason, so a bad record never stops
the rest of the batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.columns import iso_date
from marquee.operators import loads, payloads
from marquee.plans.workspace import cut_lineage
from marquee.operators.facts import FACT_KEY as FACT_KEY_COLUMNS
from marquee.operators.facts import date_range
from marquee.sources.tables import DIMENSION_COLUMNS, DIMENSION_SCHEMA, FACT_COLUMNS, FACT_SCHEMA

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])


def read_or_create(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table stored at ``path``; an empty one is created first if missing."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def quarantine(rejects: list[DataFrame], path: str | None) -> None:
    """Append rejected payloads and records (payload_id, pos, reason) to ``path``."""
    if path is None:
        return
    out = rejects[0]
    for r in rejects[1:]:
        out = out.unionByName(r)
    out.select(*QUARANTINE_SCHEMA.names).write.mode("append").parquet(path)


def incoming_fact_records(payload_table: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Typed fact records of the payloads that count, and the rejects."""
    final = payloads.final_tries(payload_table, payloads.FACT_TASK)
    records, bad_payloads = payloads.decode_with_rejects(final, payloads.FACT_RECORD_FIELDS)
    good, bad_records = payloads.typed_fact_records(records)
    return good.select(*FACT_COLUMNS), [bad_payloads, bad_records]


def plan_fact_load(existing: DataFrame, payload_table: DataFrame,
                   on_conflict: str = "skip") -> tuple[DataFrame, list[DataFrame]]:
    """The fact rows a load would append, and its rejects, without writing."""
    incoming, rejects = incoming_fact_records(payload_table)
    return loads.fact_append_unique(existing, incoming, on_conflict), rejects


def append_facts(rows: DataFrame, fact_table_path: str) -> None:
    rows.select(*FACT_COLUMNS).write.mode("append").parquet(fact_table_path)


def load_fact_payloads(spark: SparkSession, payload_table: DataFrame, fact_table_path: str,
                       quarantine_path: str | None = None, on_conflict: str = "skip") -> DataFrame:
    """Decode fact payloads, validate keys and append only new facts.

    The chosen rows are checkpointed before the append, so the returned rows
    are exactly those written; a rerun finds their keys stored and appends
    nothing, and a rerun after an interrupted append adds only what is missing.
    In ``on_conflict="error"`` mode nothing is written if any key exists or
    repeats.
    """
    existing = read_or_create(spark, fact_table_path, FACT_SCHEMA)
    rows, rejects = plan_fact_load(existing, payload_table, on_conflict)
    rows = cut_lineage(rows)
    quarantine(rejects, quarantine_path)
    append_facts(rows, fact_table_path)
    return rows


def incoming_dimension_records(payload_table: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    final = payloads.final_tries(payload_table, payloads.DIMENSION_TASK)
    records, bad_payloads = payloads.decode_with_rejects(final, payloads.DIMENSION_RECORD_FIELDS)
    good, bad_records = payloads.typed_dimension_records(records)
    return good.select(*DIMENSION_COLUMNS), [bad_payloads, bad_records]


def upsert_dimension_payloads(spark: SparkSession, payload_table: DataFrame, movies: DataFrame | None,
                              snapshot_path: str, quarantine_path: str | None = None) -> DataFrame:
    """Upsert dimension payloads into ``movies`` and write the whole result as a
    new snapshot at ``snapshot_path``; return the snapshot.  ``movies=None``
    starts from an empty dimension."""
    current = movies if movies is not None else spark.createDataFrame([], DIMENSION_SCHEMA)
    incoming, rejects = incoming_dimension_records(payload_table)
    quarantine(rejects, quarantine_path)
    loads.dimension_upsert(current, incoming).write.mode("errorifexists").parquet(snapshot_path)
    return spark.read.schema(DIMENSION_SCHEMA).parquet(snapshot_path)


def fact_key_violations(existing: DataFrame, payload_table: DataFrame) -> DataFrame:
    """Incoming fact keys that are already stored or repeat within the batch.

    Records lacking id or market or with an invalid date are not keys; a record
    with an unreadable rank still carries a key and is counted.
    """
    final = payloads.final_tries(payload_table, payloads.FACT_TASK)
    records, _ = payloads.decode_with_rejects(final, payloads.FACT_RECORD_FIELDS)
    keyed = (records.select(iso_date("crawled_date").alias("crawled_date"), "id", "market")
             .where(F.col("crawled_date").isNotNull() & F.col("id").isNotNull() & F.col("market").isNotNull()))
    return loads.key_violations(existing, keyed)


def payload_replay_drift(existing: DataFrame, payload_table: DataFrame) -> DataFrame:
    """Fact records of the payloads that count whose key is already stored with a
    different rank or revenue text (NULL equals NULL).  The fact load skips
    such records, so this lists the revisions a replay carried."""
    incoming, _ = incoming_fact_records(payload_table)
    incoming = incoming.select(*FACT_KEY_COLUMNS, F.col("rank").alias("payload_rank"),
                               F.col("revenue").alias("payload_revenue"))
    keys = incoming.select(*FACT_KEY_COLUMNS).distinct()
    first, last = keys.agg(F.min("crawled_date"), F.max("crawled_date")).first()
    stored = (date_range(existing, first, last).join(keys, FACT_KEY_COLUMNS, "left_semi")
              .select(*FACT_KEY_COLUMNS, F.col("rank").alias("stored_rank"), F.col("revenue").alias("stored_revenue")))
    both = incoming.join(stored, FACT_KEY_COLUMNS, "inner")
    differs = (~F.col("stored_rank").eqNullSafe(F.col("payload_rank"))
               | ~F.col("stored_revenue").eqNullSafe(F.col("payload_revenue")))
    return both.where(differs).select(*FACT_KEY_COLUMNS, "stored_rank", "payload_rank",
                                      "stored_revenue", "payload_revenue").dropDuplicates()
