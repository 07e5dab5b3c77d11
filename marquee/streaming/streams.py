"""Structured Streaming jobs over chart facts and crawl hand-over payloads.

* :func:`lake_copy_stream` copies a fact stream into the date-partitioned lake
  through the file sink (exactly once across restarts, via its checkpoint).
* :func:`weekly_revenue_stream` and :func:`rank_change_stream` keep per-title
  results current while facts arrive in any order; results go to a
  per-batch upsert sink (:mod:`marquee.streaming.sinks`).
* :func:`fact_payload_stream` loads fact payloads into the keyed fact table as they arrive;
  :func:`publish_fact_table` shows the table with everything loaded so far.
* :func:`dimension_payload_stream` upserts dimension payloads in arrival order
  with a streaming ``min_by``/``max_by`` aggregate per movie.

Payloads pushed after midnight starting ``logical_date + 4 days`` are late:
they are dropped from the loads and written to a quarantine stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.columns import date_partition_columns, iso_date, week_start
from marquee.operators import loads, payloads
from marquee.operators.audits import is_late_payload
from marquee.operators.facts import FACT_KEY, TITLE_KEY, with_amount
from marquee.plans.workspace import cut_lineage
from marquee.sources.tables import DIMENSION_COLUMNS, FACT_COLUMNS, FACT_SCHEMA, PARTITION_COLUMNS
from marquee.streaming.sinks import keyed_batches, latest_per_key, reduced_batches, stored_batches, write_batch

WEEKLY_KEY = ["market", "id", "week_start"]
WEEKLY_SCHEMA = T.StructType([
    T.StructField("market", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("week_start", T.DateType()), T.StructField("week_gross", T.LongType()),
    T.StructField("days", T.LongType()),
])
LATEST_DAYS_SCHEMA = T.StructType([
    T.StructField("market", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("crawled_date", T.DateType()), T.StructField("rank", T.IntegerType()),
])
ADDITION_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField("logical_date", T.DateType())])
DIMENSION_CHANGE_SCHEMA = T.StructType([
    T.StructField("movie_id", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("director", T.StringType()),
    T.StructField("last_date", T.DateType()),
])


# ---- facts --------------------------------------------------------------------------------

def lake_copy_stream(facts: DataFrame, lake_path: str, checkpoint: str):
    """Stream writer copying every fact row, with integer ``year, month, day``,
    under the lake's date partitions.  No row is dropped as late."""
    return (facts.withColumns(date_partition_columns("crawled_date")).writeStream
            .format("parquet").partitionBy(*PARTITION_COLUMNS).outputMode("append")
            .option("path", lake_path).option("checkpointLocation", checkpoint))


def weekly_revenue_stream(facts: DataFrame, changes_path: str, checkpoint: str):
    """Stream writer keeping gross and rows per market, title and Monday-based week."""
    weekly = (with_amount(facts).withColumn("week_start", week_start("crawled_date"))
              .groupBy("market", "id", "week_start")
              .agg(F.sum("amount").alias("week_gross"), F.count(F.lit(1)).alias("days")))
    return (weekly.writeStream.outputMode("update")
            .foreachBatch(keyed_batches(changes_path, WEEKLY_SCHEMA, WEEKLY_KEY))
            .option("checkpointLocation", checkpoint))


def weekly_revenue(spark: SparkSession, changes_path: str) -> DataFrame:
    return latest_per_key(spark, changes_path, WEEKLY_SCHEMA, WEEKLY_KEY)


def latest_two_days(facts: DataFrame) -> DataFrame:
    """The two latest chart days of every market and title, with the best rank of each.

    Of results joined together this gives the result of all their facts, in any order and however often they repeat.
    """
    days = facts.groupBy(*TITLE_KEY, "crawled_date").agg(F.min("rank").alias("rank"))
    newest = F.row_number().over(Window.partitionBy(*TITLE_KEY).orderBy(F.desc("crawled_date")))
    return days.withColumn("newest", newest).where("newest <= 2").select(*LATEST_DAYS_SCHEMA.names)


def rank_change_stream(facts: DataFrame, changes_path: str, checkpoint: str):
    """Stream writer keeping each market and title's latest rank change current.

    Every micro-batch adds the two latest chart days of the titles it touches; :func:`rank_changes` reads
    the result off these rows, so it depends on dates only, never on arrival order.
    """
    return (facts.writeStream
            .foreachBatch(reduced_batches(latest_two_days, changes_path, LATEST_DAYS_SCHEMA))
            .option("checkpointLocation", checkpoint))


def rank_changes(spark: SparkSession, changes_path: str) -> DataFrame:
    """Every market and title's last chart day, and how many places it climbed since the one before."""
    day = F.struct("crawled_date", "rank")
    ends = (latest_two_days(stored_batches(spark, changes_path, LATEST_DAYS_SCHEMA)).groupBy(*TITLE_KEY)
            .agg(F.min(day).alias("previous"), F.max(day).alias("last")))
    return ends.select(*TITLE_KEY, F.col("last.crawled_date").alias("last_date"),
                       F.coalesce(F.col("previous.rank") - F.col("last.rank"), F.lit(0)).alias("rank_change"))


# ---- payloads -----------------------------------------------------------------------------

def late_payload_stream(payload_stream: DataFrame, quarantine_path: str, checkpoint: str):
    """Stream writer quarantining late payloads."""
    late = payload_stream.where(is_late_payload()).select("payload_id", "task_id", "market", "logical_date",
                                                          "try_number", "pushed_at")
    return (late.writeStream.format("parquet").outputMode("append")
            .option("path", quarantine_path).option("checkpointLocation", checkpoint))


def rejected_payload_stream(payload_stream: DataFrame, task_id: str, fields: list[str],
                            quarantine_path: str, checkpoint: str):
    """Stream writer quarantining on-time payloads of ``task_id`` that are not a
    list of records, and the records the loads reject, with the same reasons as
    the batch loads."""
    on_time = payload_stream.where((F.col("task_id") == task_id) & ~is_late_payload())
    rows = payloads.decoded(on_time, fields)
    bad_payloads = (rows.where(F.col("records").isNull())
                    .select("payload_id", F.lit(None).cast("int").alias("pos"),
                            F.lit("undecodable payload").alias("reason")))
    records = (rows.where(F.col("records").isNotNull())
               .select("payload_id", F.posexplode("records").alias("p", "r"))
               .select("payload_id", (F.col("p") + 1).cast("int").alias("pos"),
                       *[F.col(f"r.{c}").alias(c) for c in fields]))
    typed = payloads.typed_fact_records if task_id == payloads.FACT_TASK else payloads.typed_dimension_records
    _, bad_records = typed(records)
    return (bad_payloads.unionByName(bad_records).writeStream.format("parquet").outputMode("append")
            .option("path", quarantine_path).option("checkpointLocation", checkpoint))


def fact_payload_stream(payload_stream: DataFrame, facts_path: str, work_path: str, checkpoint: str):
    """Stream writer loading every on-time fact payload into the table at ``facts_path`` as it arrives.

    A later try replaces an earlier one, and all tries of a hand-over share its ``logical_date``.
    So each micro-batch stores its payloads and works out anew what the days it touches add to
    the table: of each hand-over the best try counts, and keys stored before are skipped.  The result is a
    new version of those days.  A replayed batch writes its version again, which adds only copies.
    :func:`loaded_facts` reads the latest version of each day.
    """
    rows = payloads.decoded(payload_stream.where((F.col("task_id") == payloads.FACT_TASK) & ~is_late_payload()),
                            payloads.FACT_RECORD_FIELDS)
    rows = rows.select(*payloads.PAYLOAD_GROUP, "payload_id", "try_number", "pushed_at", "records")

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = cut_lineage(batch)
        days = [row[0] for row in batch.select("logical_date").distinct().collect()]
        if not days:
            return
        batch.write.mode("append").partitionBy("logical_date").parquet(f"{work_path}/arrivals")
        arrived = spark.read.schema(batch.schema).parquet(f"{work_path}/arrivals").where(F.col("logical_date").isin(days))
        best = payloads.final_tries(arrived.dropDuplicates(["payload_id"]), payloads.FACT_TASK)
        good, _ = payloads.typed_fact_records(payloads.listed_records(best, payloads.FACT_RECORD_FIELDS))
        known = loads.stored_keys_among(spark.read.schema(FACT_SCHEMA).parquet(facts_path), good, FACT_KEY)
        added = good.join(known, FACT_KEY, "left_anti").join(best.select("payload_id", "logical_date"), "payload_id")
        # A row without a fact marks the version of a day that adds none.
        marks = spark.createDataFrame([(None, None, None, None, None, day) for day in days], ADDITION_SCHEMA)
        write_batch(added.select(*ADDITION_SCHEMA.names).unionByName(marks), batch_id, f"{work_path}/additions")

    return rows.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)


_LOADED = """
SELECT v.rank, v.revenue, crawled_date, id, market FROM (
  SELECT crawled_date, id, market,
         min_by(struct(rank, revenue), struct(rank IS NULL, rank, revenue IS NULL, revenue)) AS v
  FROM parquet.`{work}/additions`
  JOIN (SELECT logical_date, max(batch_id) AS batch_id FROM parquet.`{work}/additions` GROUP BY logical_date)
    USING (logical_date, batch_id)
  WHERE id IS NOT NULL GROUP BY crawled_date, id, market)"""


def loaded_facts(spark: SparkSession, work_path: str) -> DataFrame:
    """The rows that the payloads so far add to the fact table, as one batch load of them would."""
    return spark.sql(_LOADED.format(work=work_path))


def publish_fact_table(spark: SparkSession, name: str, facts_path: str, work_path: str) -> str:
    """Make view ``name`` show the fact table with everything the stream has loaded, and return the name.
    Every query of the view sees the batches finished by then."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(FACT_COLUMNS)} FROM parquet.`{facts_path}` "
              f"UNION ALL {_LOADED.format(work=work_path)}")
    return name


def dimension_payload_stream(payload_stream: DataFrame, changes_path: str, checkpoint: str):
    """Stream writer keeping, per movie, the attributes of its first arriving
    record and the date of its last (arrival order: push time, payload id,
    position in the payload)."""
    on_time = payload_stream.where((F.col("task_id") == payloads.DIMENSION_TASK) & ~is_late_payload())
    rows = payloads.decoded(on_time, payloads.DIMENSION_RECORD_FIELDS).where(F.col("records").isNotNull())
    records = rows.select("pushed_at", "payload_id", F.posexplode("records").alias("pos", "r"))
    flat = records.select("pushed_at", "payload_id", "pos", *[F.col(f"r.{c}").alias(c) for c in DIMENSION_COLUMNS])
    arrivals = (flat.withColumn("crawled_date", iso_date("crawled_date"))
                .where(F.col("movie_id").isNotNull() & F.col("crawled_date").isNotNull()))
    order = F.struct("pushed_at", "payload_id", "pos")
    agg = arrivals.groupBy("movie_id").agg(
        F.min_by(F.struct("title", "url", "director"), order).alias("first"),
        F.max_by("crawled_date", order).alias("last_date"))
    out = agg.select("movie_id", "first.title", "first.url", "first.director", "last_date")
    return (out.writeStream.outputMode("update")
            .foreachBatch(keyed_batches(changes_path, DIMENSION_CHANGE_SCHEMA, ["movie_id"]))
            .option("checkpointLocation", checkpoint))


def upserted_movies(spark: SparkSession, movies: DataFrame, changes_path: str) -> DataFrame:
    """Stored movies with the streamed upserts applied: known movies keep their
    attributes and take the last arriving date; new movies take the first
    arriving attributes."""
    changes = latest_per_key(spark, changes_path, DIMENSION_CHANGE_SCHEMA, ["movie_id"]).withColumn("in_stream", F.lit(True))
    stored = movies.select(*DIMENSION_COLUMNS).withColumn("stored", F.lit(True))
    merged = stored.alias("s").join(changes.alias("c"), "movie_id", "full_outer")
    known = F.coalesce(F.col("stored"), F.lit(False))
    pick = [F.when(known, F.col(f"s.{c}")).otherwise(F.col(f"c.{c}")).alias(c) for c in ("title", "url", "director")]
    date = F.when(F.coalesce(F.col("in_stream"), F.lit(False)), F.col("last_date")).otherwise(F.col("s.crawled_date"))
    return merged.select(pick[0], "movie_id", pick[1], pick[2], date.alias("crawled_date"))
