"""Per-title metrics over the date-partitioned fact lake.

Inputs are the lake copies: ``revenue_lake`` (facts plus integer ``year, month,
day``; one day may have been appended twice, so exact repeats count once) and
``movies_lake`` (one row per movie per ingestion run).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.facts import (TITLE_KEY, anchor_value, daily_title_facts, date_range, distinct_facts, join_side,
                                     latest_dimension_rows, latest_rank_change_column, titled_facts, titled_ids,
                                     with_amount, with_previous_observation)


def _trailing_window(revenue_lake: DataFrame, movies_lake: DataFrame, lookback_days: int) -> DataFrame:
    anchor = anchor_value(revenue_lake, movies_lake)
    first = anchor - _dt.timedelta(days=lookback_days) if anchor else None
    return date_range(revenue_lake, first, anchor)


def total_revenue_per_title(revenue_lake: DataFrame) -> DataFrame:
    """All-time gross and number of chart days per market and title, titled or not."""
    facts = with_amount(distinct_facts(revenue_lake))
    return facts.groupBy(*TITLE_KEY).agg(
        F.sum("amount").alias("total_revenue"),
        F.count_distinct("crawled_date").alias("days"))


def week_revenue_per_title(revenue_lake: DataFrame, movies_lake: DataFrame,
                           lookback_days: int = 7) -> DataFrame:
    """Gross of the window ending at the anchor, per market and titled movie.

    The anchor is found first (a two-column scan, pre-aggregated per title) and
    the window is then read with literal date bounds, so only the trailing days
    are scanned and shuffled.
    """
    recent = titled_facts(_trailing_window(revenue_lake, movies_lake, lookback_days), movies_lake)
    facts = with_amount(distinct_facts(recent))
    return facts.groupBy(*TITLE_KEY).agg(F.sum("amount").alias("week_revenue"))


def last_seen_per_title(revenue_lake: DataFrame) -> DataFrame:
    """Latest chart date per market and title, with the (best) rank on that date.

    Exact repeats cannot change a maximum, so no de-duplication is needed and
    partial aggregation runs before the shuffle.
    """
    latest_then_best = F.struct("crawled_date", (-F.col("rank")).alias("r"))
    return revenue_lake.groupBy(*TITLE_KEY).agg(
        F.max("crawled_date").alias("last_seen"),
        F.max_by("rank", latest_then_best).alias("last_rank"))


def previous_observation(revenue_lake: DataFrame) -> DataFrame:
    """Every lake fact (one per market, title and date) with the date and rank of
    the title's previous appearance in the same market.  A date holding rows
    with different ranks reports its best rank."""
    facts = daily_title_facts(distinct_facts(revenue_lake.select("market", "id", "crawled_date", "rank")),
                              amount=None)
    return with_previous_observation(facts).select(
        "market", "id", "crawled_date", "rank", "previous_date", "previous_rank")


def latest_rank_change(revenue_lake: DataFrame) -> DataFrame:
    """Places climbed between each market and title's last two chart appearances."""
    facts = daily_title_facts(distinct_facts(revenue_lake.select("market", "id", "crawled_date", "rank")),
                              amount=None)
    return (with_previous_observation(facts)
            .groupBy(*TITLE_KEY).agg(latest_rank_change_column().alias("rank_change")))


def latest_dimension_row(movies_lake: DataFrame) -> DataFrame:
    """The versioned movies lake reduced to each movie's latest version."""
    return latest_dimension_rows(movies_lake)


def fact_dimension_join(revenue_lake: DataFrame, movies_lake: DataFrame) -> DataFrame:
    """Lake facts with their movie's latest title and director; untitled facts drop out.

    The dimension side is one row per movie, so it never multiplies facts.  At
    run time adaptive execution broadcasts it when its measured size allows and
    otherwise splits the hot-title partitions of the fact side.
    """
    movies = latest_dimension_rows(movies_lake).select(
        F.col("movie_id").alias("id"), "title", "director")
    facts = revenue_lake.dropDuplicates()
    return facts.join(join_side(movies), "id", "inner").select(
        "market", "id", "crawled_date", "rank", "revenue", "title", "director")


def titled_totals(revenue_lake: DataFrame, movies_lake: DataFrame) -> DataFrame:
    """All-time total per market and title, with the latest title when one is known."""
    movies = latest_dimension_rows(movies_lake).select(F.col("movie_id").alias("id"), "title")
    totals = with_amount(distinct_facts(revenue_lake)).groupBy(*TITLE_KEY).agg(
        F.sum("amount").alias("total_revenue"))
    return totals.join(join_side(movies), "id", "left").select("market", "id", "title", "total_revenue")


def trailing_week_facts(revenue_lake: DataFrame, movies_lake: DataFrame,
                        lookback_days: int = 7) -> DataFrame:
    """Titled lake facts inside the window ending at the anchor date (read with
    literal date bounds, so only the window's days are scanned)."""
    recent = titled_facts(_trailing_window(revenue_lake, movies_lake, lookback_days), movies_lake)
    return (with_amount(recent.dropDuplicates())
            .select("market", "id", "crawled_date", "rank", "amount"))


def report_anchor_date(revenue_lake: DataFrame, movies_lake: DataFrame,
                       lookback_days: int = 7) -> DataFrame:
    """One row: the report anchor and the first date of its window."""
    last_per_id = revenue_lake.groupBy("id").agg(F.max("crawled_date").alias("last_date"))
    anchor = (last_per_id.join(titled_ids(movies_lake), "id", "left_semi")
              .agg(F.max("last_date").alias("anchor")))
    return anchor.select("anchor", F.date_sub("anchor", lookback_days).alias("cutoff"))
