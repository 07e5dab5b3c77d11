"""Decoding crawl hand-over payloads.

A payload is the text form of a list of records whose values are text in
single quotes (``[{'rank': '1', 'revenue': '4,000', ...}]``).  A double quote
inside a value is an ordinary character.  Spark's JSON reader takes
single-quoted strings as they are, so decoding is one native ``from_json``.
A payload that is cut off part way, or is not such a list, decodes to NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.columns import integer_text, iso_date
from marquee.plans.workspace import cut_lineage

FACT_TASK = "crawl_fact_data"
DIMENSION_TASK = "crawl_dim_data"
PAYLOAD_GROUP = ["dag_id", "task_id", "market", "logical_date"]

FACT_RECORD_FIELDS = ["rank", "revenue", "crawled_date", "id", "market"]
DIMENSION_RECORD_FIELDS = ["title", "movie_id", "url", "director", "crawled_date"]

_JSON_OPTIONS = {"allowSingleQuotes": "true", "allowUnquotedControlChars": "true", "mode": "PERMISSIVE",
                 "columnNameOfCorruptRecord": "corrupt"}

# A value that is not quoted: the text after a closing quote and a colon.
_BARE_VALUE = r"'\s*:\s*[^'\s]"


def decoded(payloads: DataFrame, fields: list[str], column: str = "records") -> DataFrame:
    """Add ``records``: the payload's records as structs of text, NULL when the
    payload is anything but one list of records with quoted values.

    The list is read as the only field of an object, so a single record or text
    after the list makes the whole object corrupt.  ``\\xNN`` escapes stand for
    one character, as in the text form that payloads are written in.
    """
    record = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    schema = T.StructType([T.StructField("r", T.ArrayType(record)), T.StructField("corrupt", T.StringType())])
    text = F.regexp_replace("payload", r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})", r"$1\\u00$2")
    parsed = F.from_json(F.concat(F.lit("{'r': "), text, F.lit("}")), schema, _JSON_OPTIONS)
    listed = F.col("payload").rlike(r"^\s*\[") & ~F.col("payload").rlike(_BARE_VALUE)
    return (payloads.withColumn("__parsed", parsed)
            .withColumn(column, F.when(listed & F.col("__parsed.corrupt").isNull(), F.col("__parsed.r"))).drop("__parsed"))


def payload_records(payloads: DataFrame, task_id: str, fields: list[str]) -> DataFrame:
    """One row per record of every payload of ``task_id`` (all tries):
    ``payload_id``, ``pos`` from 1, then the record's fields as written."""
    return listed_records(decoded(payloads.where(F.col("task_id") == task_id), fields), fields)


def listed_records(rows: DataFrame, fields: list[str]) -> DataFrame:
    """One row per record of decoded payloads; NULL and empty lists give none."""
    exploded = rows.select("payload_id", F.posexplode("records").alias("p", "r"))
    return exploded.select("payload_id", (F.col("p") + 1).cast("int").alias("pos"),
                           *[F.col(f"r.{f}").alias(f) for f in fields])


def fact_payload_records(payloads: DataFrame) -> DataFrame:
    return payload_records(payloads, FACT_TASK, FACT_RECORD_FIELDS)


def dim_payload_records(payloads: DataFrame) -> DataFrame:
    return payload_records(payloads, DIMENSION_TASK, DIMENSION_RECORD_FIELDS)


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Payloads that are not a list of records (cut off part way, for example),
    for quarantine and re-crawl."""
    return (decoded(payloads, []).where(F.col("records").isNull())
            .select("payload_id", "task_id", "market", "logical_date", "try_number",
                    F.length("payload").alias("length")))


def final_tries(payloads: DataFrame, task_id: str) -> DataFrame:
    """Per hand-over group, the payload that counts: highest try, then latest
    push, then largest id.  Chosen on the narrow columns; the payload text
    joins back by id (one row per group, which adaptive execution broadcasts
    when small)."""
    mine = payloads.where(F.col("task_id") == task_id)
    winners = (mine.groupBy(*PAYLOAD_GROUP)
               .agg(F.max_by("payload_id", F.struct("try_number", "pushed_at", "payload_id")).alias("payload_id")))
    return mine.join(winners.select("payload_id"), "payload_id", "left_semi")


def decode_with_rejects(payloads: DataFrame, fields: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split payloads into decoded records (with ``payload_id`` and ``pos``) and
    rejected payloads (with a reason).  Payloads are decoded once and stored."""
    rows = cut_lineage(decoded(payloads, fields).select("payload_id", "records"))
    bad = (rows.where(F.col("records").isNull())
           .select("payload_id", F.lit(None).cast("int").alias("pos"), F.lit("undecodable payload").alias("reason")))
    return listed_records(rows, fields), bad


def typed_fact_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type decoded fact records: rank as integer, date as ISO date, revenue kept
    as text.  Records lacking id or market, or with an unreadable rank or date,
    are rejected with a reason."""
    typed = records.select("payload_id", "pos", integer_text("rank").alias("rank"), "revenue",
                           iso_date("crawled_date").alias("crawled_date"), "id", "market",
                           F.col("rank").alias("rank_text"), F.col("crawled_date").alias("date_text"))
    reason = (F.when(F.col("id").isNull(), "missing id")
              .when(F.col("market").isNull(), "missing market")
              .when(F.col("crawled_date").isNull(), "invalid crawled_date")
              .when(F.col("rank").isNull(), "invalid rank"))
    flagged = typed.withColumn("reason", reason)
    good = flagged.where(F.col("reason").isNull()).select("payload_id", "pos", "rank", "revenue",
                                                          "crawled_date", "id", "market")
    bad = flagged.where(F.col("reason").isNotNull()).select("payload_id", "pos", "reason")
    return good, bad


def typed_dimension_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type decoded dimension records; records without movie_id or a valid ISO
    date are rejected with a reason."""
    typed = records.select("payload_id", "pos", "title", "movie_id", "url", "director",
                           iso_date("crawled_date").alias("crawled_date"))
    reason = (F.when(F.col("movie_id").isNull(), "missing movie_id")
              .when(F.col("crawled_date").isNull(), "invalid crawled_date"))
    flagged = typed.withColumn("reason", reason)
    good = flagged.where(F.col("reason").isNull()).drop("reason")
    bad = flagged.where(F.col("reason").isNotNull()).select("payload_id", "pos", "reason")
    return good, bad
