"""Prepare a text corpus for training, from raw documents to packed sequences.

Each stage is a function of (session, documents, folder with the tables) and returns a
DataFrame, which is stored and read again as the documents of the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.jobs import GOOD_SCORE, read, tokenizer_file
from marquee.llm.line_dedup import remove_site_boilerplate
from marquee.llm.near_duplicates import keep_one_of_each_group
from marquee.llm.packing import pack_documents
from marquee.llm.personal_data import redact_personal_data
from marquee.llm.quality import score_quality
from marquee.plans.workspace import cut_lineage


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as the texts are now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules do not reject."""
    scored = score_quality(docs, read(spark, folder, "labels"))
    return scored.where(F.col("score") >= GOOD_SCORE).select(*docs.columns)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that many sites share."""
    return _measured(remove_site_boilerplate(docs).select(*docs.columns))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of exact and near copies."""
    return keep_one_of_each_group(docs)


def redact_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _measured(redact_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in training sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good_documents),
    ("boilerplate", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
