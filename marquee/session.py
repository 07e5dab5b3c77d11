"""Session settings the jobs are designed for.

Joins are written as plain equi-joins: adaptive execution measures each side at
run time, broadcasts a side only when its measured size is under the threshold,
and splits oversized (hot-key) partitions of the other side.  These settings are
Spark defaults in recent releases; they are spelled out so a cluster profile
that changed them is put back.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Page bodies reach the Python parsers in Arrow batches capped by bytes, so a
    # batch of very large pages cannot exhaust a worker's memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "64m",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "marquee", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def spark_context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def parallelism(spark: SparkSession) -> int:
    """How many tasks the cluster runs at once (the shuffle partition count when
    the session cannot tell)."""
    sc = spark_context(spark)
    if sc is not None:
        return sc.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
