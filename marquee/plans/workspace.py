"""Where jobs put what they write.

Everything goes under the session's shared checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at storage every executor
reaches.  Each run takes a fresh sub-folder, so concurrent or repeated runs
never see each other's files.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.session import parallelism, spark_context


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    A session on one machine may name none; a folder under the catalog's
    warehouse is used then.  On a cluster that is an error, since executors
    would not see each other's files.
    """
    sc = spark_context(spark)
    folder = (sc.getCheckpointDir() if sc else None) or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if sc and not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        folder = f"{warehouse.rstrip('/')}/_marquee_checkpoints"
        if sc:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")



def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder for one run of job ``name``."""
    return f"{shared_folder(spark)}/marquee-runs/{name}-{uuid.uuid4().hex[:12]}"


def run_suffix(folder: str) -> str:
    """Identifier-safe suffix taken from a run folder name (for catalog names)."""
    return re.sub(r"[^0-9A-Za-z_]", "_", folder.rsplit("/", 1)[-1])


def cut_lineage(df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Materialize ``df`` once as a Parquet table under the shared checkpoint
    folder and return it read back: a short plan whose files survive executor
    loss, unlike a local checkpoint.  ``partition_by`` gives rows with equal values there a folder
    of their own.  (An RDD checkpoint of an unpersisted
    DataFrame would compute it twice.)"""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/marquee-materialized/{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def in_few_tasks(df: DataFrame) -> DataFrame:
    """``df`` in at most four partitions for each task that the cluster runs at once, without a shuffle.
    Steps of a loop, which often have few rows, then do not write a small file for each shuffle partition."""
    return df.coalesce(4 * parallelism(df.sparkSession))
