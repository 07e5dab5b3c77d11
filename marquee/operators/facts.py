"""Building blocks over the fact and dimension tables.

Conventions: a *fact* row has ``rank, revenue, crawled_date, id, market``; a
*dimension* row has ``title, movie_id, url, director, crawled_date``.  Facts of
different markets never combine (their currencies differ), so per-title work is
keyed by ``(market, id)``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import parse_amount
from marquee.session import parallelism

TITLE_KEY = ["market", "id"]
FACT_KEY = ["crawled_date", "id", "market"]

#: Spark writes rows for up to this many partitions straight to their files (by default); for more
#: it first gathers and sorts them in memory.
DIRECT_PARTITIONS = 200


def with_amount(facts: DataFrame, revenue: str = "revenue", name: str = "amount") -> DataFrame:
    """Add the parsed 64-bit day gross (NULL where the text is not a number)."""
    return facts.withColumn(name, parse_amount(revenue))


def distinct_facts(lake_facts: DataFrame, tasks: int | None = None) -> DataFrame:
    """Drop exact repeated rows of a lake copy (a day appended more than once).

    De-duplication is an aggregate without functions, so each scan task combines
    the copies it holds before the shuffle.  A reducer then receives at most one
    copy of a row per map task, however large a group of copies is.  The rows
    are then hash-partitioned on ``(market, id)``: every per-title reduction,
    window and aggregate that follows is keyed by a superset of that and adds
    no further shuffle.

    ``tasks`` fixes the number of partitions, which adaptive execution otherwise
    chooses by their size, and rows are dealt out before copies are dropped.
    """
    if tasks is None:
        return lake_facts.dropDuplicates().repartition(*TITLE_KEY)
    return dealt_distinct(lake_facts, tasks).repartition(tasks, *TITLE_KEY)


def dealt_distinct(rows: DataFrame, tasks: int) -> DataFrame:
    """Distinct rows, where scan tasks combine nothing.

    Combining there takes memory for every different row of a scan task, and
    those grow with the files.  So rows are dealt out first, and each of up to
    ``DIRECT_PARTITIONS`` tasks drops the copies of its share.
    """
    return rows.repartition(min(tasks, DIRECT_PARTITIONS), *rows.columns).dropDuplicates()


def titled_ids(dimension: DataFrame) -> DataFrame:
    """Distinct movie ids that have at least one dimension row."""
    return dimension.select(F.col("movie_id").alias("id")).where(F.col("id").isNotNull()).distinct()


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def latest_dimension_rows(dimension_lake: DataFrame) -> DataFrame:
    """Each movie's latest version: greatest ``crawled_date``; among distinct rows
    of that date the lowest title, then url, then director (NULL sorts last, dates too).

    One hash aggregate keyed by ``movie_id``; partial aggregation collapses the
    repeated versions before the shuffle.
    """
    order = F.struct(F.col("crawled_date").isNull(), (-F.unix_date("crawled_date")).alias("d"),
                     *_nulls_last("title"), *_nulls_last("url"), *_nulls_last("director"))
    value = F.struct("title", "url", "director", "crawled_date")
    return (dimension_lake
            .where(F.col("movie_id").isNotNull())
            .groupBy("movie_id")
            .agg(F.min_by(value, order).alias("v"))
            .select("v.title", "movie_id", "v.url", "v.director", "v.crawled_date"))


def join_side(reduced: DataFrame) -> DataFrame:
    """An aggregated table as the small side of a join on a skewed key.

    Adaptive execution splits a hot key only if both sides are shuffled for the
    join itself.  An aggregate on the join key is already in place, so it is dealt
    out once more; that moves one row for each key.
    """
    return reduced.repartition(parallelism(reduced.sparkSession))


def titled_facts(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Facts whose id has a dimension row; a movie never multiplies facts."""
    return facts.join(join_side(titled_ids(dimension)), "id", "left_semi")


def anchor_date(facts: DataFrame, dimension: DataFrame) -> Column:
    """Scalar column: the latest chart date among facts whose id is titled.

    Dates are reduced per id before the semi-join (partial aggregation makes the
    shuffle as small as the number of ids per task), and the single value is
    planned as a scalar subquery, so no fact row crosses to the driver.
    """
    last_per_id = facts.groupBy("id").agg(F.max("crawled_date").alias("last_date"))
    return (last_per_id.join(titled_ids(dimension), "id", "left_semi")
            .agg(F.max("last_date")).scalar())


def anchor_value(facts: DataFrame, dimension: DataFrame) -> _dt.date | None:
    """The anchor date as one Python value (see :func:`anchor_date`).  Jobs that
    only need the window use it as a literal, which reaches the scan as a
    pushed filter and, on a date-partitioned lake, as a partition filter."""
    return (facts.groupBy("id").agg(F.max("crawled_date").alias("last_date"))
            .join(titled_ids(dimension), "id", "left_semi").agg(F.max("last_date")).first()[0])


def date_range(df: DataFrame, first: _dt.date | None, last: _dt.date | None,
               date: str = "crawled_date") -> DataFrame:
    """Rows dated ``first`` to ``last`` (both included; empty when either is None).

    The literal bounds are pushed to the Parquet scan; when the rows carry the
    integer ``year, month, day`` partition columns the same bounds also prune
    whole date partitions.
    """
    if first is None or last is None:
        return df.limit(0)
    cond = (F.col(date) >= F.lit(first)) & (F.col(date) <= F.lit(last))
    if {"year", "month", "day"} <= set(df.columns):
        part_date = F.make_date("year", "month", "day")
        cond = cond & (part_date >= F.lit(first)) & (part_date <= F.lit(last))
    return df.where(cond)


def in_window(anchor: Column, lookback_days: int = 7, date: str = "crawled_date") -> Column:
    """``anchor - lookback_days <= date <= anchor`` (both ends included: eight dates by default).

    Written as one day difference so the anchor (a scalar subquery) appears once.
    """
    return F.date_diff(anchor, F.col(date)).between(0, lookback_days)


def daily_title_facts(facts: DataFrame, amount: str | None = "amount") -> DataFrame:
    """One row per market, title and chart date: the best (lowest) rank of that
    date and, when ``amount`` is given, the summed amount of the date's distinct
    rows (NULL when all are NULL).

    Keyed by a superset of ``(market, id)``, so it shares its exchange with the
    per-title window and aggregate that follow.
    """
    aggs = [F.min("rank").alias("rank")]
    if amount:
        aggs.append(F.sum(amount).alias(amount))
    return facts.groupBy(*TITLE_KEY, "crawled_date").agg(*aggs)


def with_previous_observation(facts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add ``previous_date`` and ``previous_rank``: the same title's previous chart
    appearance in the same market, however many days back."""
    from pyspark.sql import Window

    w = Window.partitionBy(*(keys or TITLE_KEY)).orderBy("crawled_date")
    return (facts.withColumn("previous_date", F.lag("crawled_date").over(w))
            .withColumn("previous_rank", F.lag("rank").over(w)))


def latest_rank_change_column() -> Column:
    """Aggregate: previous rank minus rank on the latest date, 0 if either is missing.

    Needs ``previous_rank`` from :func:`with_previous_observation`.
    """
    change = F.max_by(F.col("previous_rank") - F.col("rank"), F.col("crawled_date"))
    return F.coalesce(change, F.lit(0)).cast("int")
