"""Keyed loads without a transactional table format.

* :func:`fact_append_unique` keeps the fact key ``(crawled_date, id, market)``
  unique: incoming keys already stored are skipped (or raise), and within the
  batch the lowest rank wins.
* :func:`dimension_upsert` inserts new movies and, for known ones, moves only
  the date: title, url and director are those first written, NULLs included.
* :func:`incremental_select` picks the source rows past a lake's high-water mark.

All three are set operations (anti-joins, aggregates and one outer join), so
they scale with the batch, not with a row-at-a-time database round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.facts import FACT_KEY, date_range
from marquee.sources.tables import DIMENSION_COLUMNS, FACT_COLUMNS


class KeyConflict(ValueError):
    """Raised in ``on_conflict="error"`` mode when incoming keys exist or repeat."""


def key_violations(existing: DataFrame, incoming: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Incoming keys that are already stored or appear in more than one incoming
    record: ``exists`` and ``copies`` (incoming records with the key).

    Incoming is counted per key first, so the semi-join meets one row per key.
    """
    keys = keys or FACT_KEY
    copies = incoming.where(_all_not_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    stored = stored_keys_among(existing, copies, keys).withColumn("exists", F.lit(True))
    flagged = copies.join(stored, keys, "left").withColumn("exists", F.coalesce("exists", F.lit(False)))
    return flagged.where(F.col("exists") | (F.col("copies") > 1)).select(*keys, "exists", "copies")


def stored_keys_among(existing: DataFrame, incoming: DataFrame, keys: list[str],
                      date: str = "crawled_date") -> DataFrame:
    """The distinct keys of ``incoming`` that ``existing`` already holds.

    A batch covers a few chart dates.  Their bounds are read first (one small
    aggregate) and the stored table is read only between them: the literal
    bounds reach the scan, where row-group statistics skip the rest of a table
    that grows by daily appends.  What is read is only streamed through a
    semi-join against the batch's keys, so the table is never shuffled whole.
    """
    batch_keys = incoming.select(*keys).where(_all_not_null(keys)).distinct()
    stored = existing.select(*keys)
    if date in keys:
        first, last = batch_keys.agg(F.min(date), F.max(date)).first()
        stored = date_range(stored, first, last, date)
    return stored.join(batch_keys, keys, "left_semi").distinct()


def _all_not_null(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def best_per_key(incoming: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One record per key: the lowest rank, ties broken by the smallest revenue text."""
    keys = keys or FACT_KEY
    others = [c for c in FACT_COLUMNS if c not in keys]
    best = F.min_by(F.struct(*others), F.struct(F.col("rank").isNull(), "rank",
                                                  F.col("revenue").isNull(), "revenue"))
    return incoming.groupBy(*keys).agg(best.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in others])


def fact_append_unique(existing: DataFrame, incoming: DataFrame, on_conflict: str = "skip",
                       keys: list[str] | None = None) -> DataFrame:
    """The rows to append so that, with ``existing``, keys stay unique.

    ``on_conflict="skip"`` drops incoming keys already stored and keeps the best
    record of keys repeated within the batch; ``"error"`` raises
    :class:`KeyConflict` (before anything is written) if any incoming key exists
    or repeats.  A NULL key part always raises.
    """
    keys = keys or FACT_KEY
    if incoming.where(~_all_not_null(keys)).limit(1).count():
        raise KeyConflict("incoming facts with a NULL key part")
    if on_conflict == "error":
        if key_violations(existing, incoming, keys).limit(1).count():
            raise KeyConflict("incoming fact keys already exist or repeat within the batch")
    elif on_conflict != "skip":
        raise ValueError(f"unknown on_conflict mode {on_conflict!r}")
    fresh = incoming.join(stored_keys_among(existing, incoming, keys), keys, "left_anti")
    return best_per_key(fresh, keys).select(*FACT_COLUMNS)


def dimension_upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """The whole new dimension after upserting ``incoming`` records.

    Records count in write order: by ``crawled_date``, then title, url, director.
    A known movie keeps its stored title, url and director and takes the date
    of its last written record, even if older.  A new movie takes its
    attributes from its first written record and its date from the last.
    Movies without records are unchanged.
    """
    order = F.struct("crawled_date", "title", "url", "director")
    batch = (incoming.where(F.col("movie_id").isNotNull()).groupBy("movie_id")
             .agg(F.min_by(F.struct("title", "url", "director"), order).alias("first"),
                  F.max_by("crawled_date", order).alias("last_date"))
             .withColumn("in_batch", F.lit(True)))
    stored = existing.select(*DIMENSION_COLUMNS).withColumn("stored", F.lit(True))
    merged = stored.join(batch, "movie_id", "full_outer")
    known = F.coalesce(F.col("stored"), F.lit(False))

    def pick(c: str) -> Column:
        return F.when(known, F.col(c)).otherwise(F.col(f"first.{c}")).alias(c)

    date = F.when(F.coalesce(F.col("in_batch"), F.lit(False)), F.col("last_date")).otherwise(F.col("crawled_date"))
    return merged.select(pick("title"), "movie_id", pick("url"), pick("director"), date.alias("crawled_date"))


def incremental_select(source: DataFrame, mark, date: str = "crawled_date") -> DataFrame:
    """Source rows strictly after ``mark`` (a date or a scalar column); all rows
    when ``mark`` is None.  Rows on or before the mark are never taken.

    A literal mark reaches the scan (and a database query); on rows carrying
    ``year, month, day`` partition columns it also prunes whole date partitions.
    """
    if mark is None:
        return source
    bound = mark if isinstance(mark, Column) else F.lit(mark).cast("date")
    cond = F.col(date) > bound
    if not isinstance(mark, Column) and {"year", "month", "day"} <= set(source.columns):
        cond = cond & (F.make_date("year", "month", "day") > bound)
    return source.where(cond)
