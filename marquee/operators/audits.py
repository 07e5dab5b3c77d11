"""Audits of the stored tables: lake marks and reconciliation, dimension
versions, repeated pushes and fetches, and late hand-overs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import date_partition_columns, parse_amount
from marquee.operators.facts import FACT_KEY
from marquee.sources.tables import FACT_COLUMNS

OK_STATUS = 200
LATE_AFTER_DAYS = 4
PAYLOAD_GROUP = ["dag_id", "task_id", "market", "logical_date"]


def high_water_mark(lakes: dict[str, DataFrame], date: str = "crawled_date") -> DataFrame:
    """One row per named lake: its greatest date (NULL when empty) and row count."""
    marks = [lake.agg(F.max(date).alias("mark"), F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("lake"), "mark", "rows")
             for name, lake in lakes.items()]
    out = marks[0]
    for m in marks[1:]:
        out = out.unionByName(m)
    return out


def lake_mark(lake: DataFrame, date: str = "crawled_date"):
    """Scalar column: the greatest date already copied into a lake."""
    return lake.agg(F.max(date)).scalar()


def fact_lake_reconciliation(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Day-by-day comparison of the fact table with its lake copy, up to the
    lake's mark: rows on each side, source keys missing from the lake, exact
    repeats in the lake, and keys whose rank or revenue differ.

    Both sides are tagged and unioned and counted per row variant with
    combinable sums, so copies are counted inside each scan task before the
    shuffle; then per key and per date.  No join is needed.
    """
    mark = lake_mark(lake)
    tagged = (source.select(*FACT_KEY, "rank", "revenue", F.lit(1).alias("s"), F.lit(0).alias("l"))
              .unionByName(lake.select(*FACT_KEY, "rank", "revenue", F.lit(0).alias("s"), F.lit(1).alias("l")))
              .where(F.col("crawled_date") <= mark))
    variants = tagged.groupBy(*FACT_KEY, "rank", "revenue").agg(F.sum("s").alias("s"), F.sum("l").alias("l"))
    keys = variants.groupBy(*FACT_KEY).agg(
        F.sum("s").alias("source_rows"),
        F.sum("l").alias("lake_rows"),
        F.sum(F.greatest(F.col("l") - 1, F.lit(0))).alias("repeated"),
        F.max(((F.col("l") > 0) & (F.col("s") == 0)).cast("int")).alias("lake_only_variant"))
    in_source = F.col("source_rows") > 0
    return keys.groupBy("crawled_date").agg(
        F.sum("source_rows").alias("source_rows"),
        F.sum("lake_rows").alias("lake_rows"),
        F.count_if(in_source & (F.col("lake_rows") == 0)).alias("missing"),
        F.sum("repeated").alias("repeated"),
        F.count_if(in_source & (F.col("lake_rows") > 0) & (F.col("lake_only_variant") == 1)).alias("differing"))


def late_fact_recovery(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Source facts dated on or before the lake's mark whose key the lake lacks
    (rows the strictly-after incremental copy skipped), with integer
    ``year, month, day`` ready to append."""
    mark = lake_mark(lake)
    late = (source.where(F.col("crawled_date") <= mark)
            .join(lake.select(*FACT_KEY), FACT_KEY, "left_anti"))
    return late.select(*FACT_COLUMNS).withColumns(date_partition_columns("crawled_date"))


def dimension_version_history(movies_lake: DataFrame) -> DataFrame:
    """Per movie: lake rows, distinct versions, first and last date, and the
    number of distinct (title, url, director) combinations (NULL is a value)."""
    return movies_lake.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("title", "url", "director", "crawled_date")).alias("versions"),
        F.min("crawled_date").alias("first_date"),
        F.max("crawled_date").alias("last_date"),
        F.count_distinct(F.struct("title", "url", "director")).alias("attribute_sets"))


def payload_retry_changes(payloads: DataFrame) -> DataFrame:
    """Hand-over groups pushed more than once, with how many distinct payload
    texts they carried and when they were first and last pushed."""
    return (payloads.groupBy(*PAYLOAD_GROUP).agg(
        F.count(F.lit(1)).alias("tries"),
        F.count_distinct(F.struct("payload")).alias("distinct_payloads"),
        F.min("pushed_at").alias("first_pushed"),
        F.max("pushed_at").alias("last_pushed"))
        .where(F.col("tries") > 1))


def body_digest(html: str = "html"):
    """SHA-256 of a page body (NULL stays NULL): distinct bodies are counted on
    32-byte digests so page bodies never cross a shuffle."""
    return F.sha2(F.col(html), 256)


def refetch_changes(pages: DataFrame) -> DataFrame:
    """Urls fetched successfully at least twice, with the number of distinct
    bodies (by SHA-256 digest; NULL counts as a value) and the fetch span."""
    ok = pages.where(F.col("status") == OK_STATUS).select("url", "fetched_at", body_digest().alias("body"))
    return (ok.groupBy("url").agg(
        F.count(F.lit(1)).alias("ok_fetches"),
        F.count_distinct(F.struct("body")).alias("distinct_bodies"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"))
        .where(F.col("ok_fetches") >= 2))


def latest_ok_fetch(pages: DataFrame) -> DataFrame:
    """Per url, the fetch extraction should read: the latest with status 200
    (ties: largest page_id).  Reads only the narrow columns, never the body."""
    ok = F.col("status") == OK_STATUS
    return (pages.where(ok).groupBy("url")
            .agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")))


def page_fetch_latest(pages: DataFrame) -> DataFrame:
    """Per stored url: the chosen fetch (NULL when none succeeded), the number of
    fetches and how many failed."""
    ok = F.col("status") == OK_STATUS
    chosen = F.max_by(F.when(ok, F.struct("page_id", "fetched_at")), F.when(ok, F.struct("fetched_at", "page_id")))
    return (pages.groupBy("url").agg(
        chosen.alias("c"), F.count(F.lit(1)).alias("fetches"),
        F.count_if(~ok | F.col("status").isNull()).alias("failed"))
        .select("url", F.col("c.page_id").alias("page_id"), F.col("c.fetched_at").alias("fetched_at"),
                "fetches", "failed"))


def late_deadline():
    """Midnight starting ``logical_date + 4 days``: a payload pushed after it is late."""
    return F.date_add("logical_date", LATE_AFTER_DAYS).cast("timestamp_ntz")


def is_late_payload():
    return F.col("pushed_at") > late_deadline()


def late_payload_audit(payloads: DataFrame) -> DataFrame:
    """Payloads pushed too late for the streaming loads, with whole hours late
    counted from the end of their logical day."""
    day_end = F.date_add("logical_date", 1).cast("timestamp_ntz")
    return (payloads.where(is_late_payload())
            .select("payload_id", "task_id", "market", "logical_date", "pushed_at",
                    F.timestamp_diff("HOUR", day_end, F.col("pushed_at")).cast("bigint").alias("hours_late")))


def revenue_text_issues(facts: DataFrame) -> DataFrame:
    """Per market, why stored gross texts do or do not parse: NULL text, empty
    text, a leftover currency sign in front, amounts beyond 32 bits (kept whole,
    but too large for a 32-bit reader), and all unreadable amounts."""
    text = F.col("revenue")
    amount = parse_amount("revenue")
    return facts.groupBy("market").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_if(text.isNull()).alias("null_text"),
        F.count_if(text == "").alias("empty_text"),
        F.count_if(text.rlike("^[^0-9,]")).alias("currency_sign"),
        F.count_if(amount > 2147483647).alias("over_32_bits"),
        F.count_if(amount.isNull()).alias("unreadable"))
