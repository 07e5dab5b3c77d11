"""Restart-safe sinks for streaming results.

``foreachBatch`` hands every micro-batch with its id.  Each batch's rows are
appended under its own ``batch_id=N`` partition.  A batch replayed after a
failure carries the same id and the same rows, so a replay can only add
identical copies.  The current state of a keyed result is the row of each key
from its latest batch, which copies cannot change.  Nothing is ever deleted.

Every so many batches the state is merged into one snapshot.  Reading the state takes the newest
snapshot and the batches after it, so it does not grow with every change ever written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_SNAPSHOTS = "last long, snapshot string"


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Append one micro-batch's rows under partition ``batch_id``."""
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").partitionBy("batch_id").parquet(path)


def keyed_batches(path: str, schema: T.StructType, keys: list[str], merge_every: int = 50) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps each key's latest row under ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, path)
        if batch_id % merge_every == merge_every - 1:
            merge_batches(latest_per_key(batch.sparkSession, path, schema, keys), path, batch_id)
    return write


def reduced_batches(reduce: Callable[[DataFrame], DataFrame], path: str, schema: T.StructType,
                    merge_every: int = 50) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps what ``reduce`` leaves of each batch under ``path``.

    ``reduce`` must give the same for reduced batches together as for all their rows (like a maximum).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(reduce(batch), batch_id, path)
        if batch_id % merge_every == merge_every - 1:
            merge_batches(reduce(stored_batches(batch.sparkSession, path, schema)), path, batch_id)
    return write


def merge_batches(state: DataFrame, path: str, last: int) -> None:
    """Store the ``state`` up to batch ``last`` as one snapshot.  It counts once it is listed, so a merge
    that was stopped leaves no trace in the results."""
    snapshot = f"{path}/_merged/{uuid.uuid4().hex}"
    state.withColumn("batch_id", F.lit(last).cast("long")).write.parquet(snapshot)
    state.sparkSession.createDataFrame([(last, snapshot)], _SNAPSHOTS).coalesce(1).write.mode("append").parquet(f"{path}/_snapshots")


def _newest_snapshot(spark: SparkSession, path: str) -> tuple[int, str] | None:
    try:
        return spark.read.schema(_SNAPSHOTS).parquet(f"{path}/_snapshots").agg(F.max(F.struct("last", "snapshot"))).first()[0]
    except AnalysisException:  # nothing merged yet
        return None


def stored_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest snapshot under ``path`` and all rows of later batches, with their ``batch_id`` (empty when none)."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        changes = spark.read.schema(full).parquet(path)
        changes.schema
    except AnalysisException:
        return spark.createDataFrame([], full)
    merged = _newest_snapshot(spark, path)
    if merged:
        changes = changes.where(F.col("batch_id") > merged[0]).unionByName(spark.read.schema(full).parquet(merged[1]))
    return changes


def latest_per_key(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Each key's row from the latest batch written under ``path`` (empty when none)."""
    values = [c for c in schema.names if c not in keys]
    latest = stored_batches(spark, path, schema).groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]).select(*schema.names)


def start_query(writer, spark: SparkSession | None = None, state_partitions: int | None = None, **trigger):
    """Start a stream writer.  ``state_partitions`` sets how many partitions its
    shuffles and state use.  A streaming query fixes that number when it first
    starts (later restarts keep it), so it is set on the session only for the
    start and then put back."""
    if state_partitions is None or spark is None:
        return writer.trigger(**trigger).start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.trigger(**trigger).start()
    finally:
        spark.conf.set(key, previous)


def run_to_completion(writer, spark: SparkSession | None = None, state_partitions: int | None = None):
    """Start a stream with an available-now trigger and wait until it has
    processed everything present at start; return the finished query."""
    query = start_query(writer, spark, state_partitions, availableNow=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
