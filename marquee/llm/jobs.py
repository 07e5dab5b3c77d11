"""The operators of this subpackage applied to a folder of tables.

Every function takes a session and the folder that holds ``<table>.parquet``,
reads whole tables and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.bpe import check_round_trip
from marquee.llm.collocations import top_collocations
from marquee.llm.fingerprints import fingerprint_edits
from marquee.llm.line_dedup import remove_site_boilerplate
from marquee.llm.near_duplicates import near_duplicate_groups
from marquee.llm.packing import pack_documents
from marquee.llm.passages import repeated_passages
from marquee.llm.personal_data import KINDS as PERSONAL_KINDS
from marquee.llm.personal_data import find_personal_data
from marquee.llm.quality import score_quality
from marquee.llm.secret_scan import KINDS as SECRET_KINDS
from marquee.llm.secret_scan import scan_secrets
from marquee.llm.token_files import read_token_documents, write_token_files
from marquee.llm.vector_search import top_inner_products
from marquee.plans.workspace import new_run_folder

#: A document counts as good from this quality score on.
GOOD_SCORE = 0.3


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the group of exact and near copies it belongs to."""
    return near_duplicate_groups(read(spark, folder, "documents"))


def span_text(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans (start, kind, end) as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def span_digest(found: DataFrame, id_col: str, kinds: tuple[str, ...], known: int) -> DataFrame:
    """Counts and a checksum of the spans of the first ``known`` kinds, and all spans as text."""
    base = F.filter("spans", lambda s: s["kind"] < known)
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == at)).cast("long").alias(f"n_{kinds[at]}")
              for at in range(known)]
    return found.select(id_col, *counts, F.sha2(span_text(base, kinds), 256).alias("base_sha256"),
                        span_text(F.col("spans"), kinds).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans."""
    return span_digest(scan_secrets(read(spark, folder, "documents")), "doc_id", SECRET_KINDS, 3)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprint_edits(read(spark, folder, "documents"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return remove_site_boilerplate(read(spark, folder, "documents"))


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in packed sequences of 1024 tokens."""
    return pack_documents(read(spark, folder, "documents"), tokenizer_file())


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and checksums of every document, encoded and decoded again."""
    return check_round_trip(read(spark, folder, "documents"), tokenizer_file())


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding by inner product."""
    return top_inner_products(read(spark, folder, "embeddings"), "id % 20 = 0")


def held_out(id_col: str) -> Column:
    """Whether a row is kept from training: a fifth of all ids, by their checksum."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt without the held-out fifth."""
    labels = read(spark, folder, "labels").where(~held_out("doc_id"))
    scored = score_quality(read(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    return span_digest(find_personal_data(read(spark, folder, "documents")), "doc_id", PERSONAL_KINDS * 2, 4)


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share with an earlier document."""
    return repeated_passages(read(spark, folder, "documents"))


def stored_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum, read back from files of token sequences."""
    files = new_run_folder(spark, "token-files")
    write_token_files(read(spark, folder, "documents"), tokenizer_file(), files)
    return read_token_documents(spark, files)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return top_collocations(read(spark, folder, "documents"))
