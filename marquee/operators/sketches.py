"""Approximate summaries with bounded error, computed in one aggregation pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.facts import with_amount


def approx_distinct_titles_per_market(facts: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct titles per market (about 1% standard error)."""
    return facts.groupBy("market").agg(F.approx_count_distinct("id", relative_sd).alias("titles"))


def approx_revenue_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of daily gross per market, with rank error at
    most ``1/accuracy`` of the market's count; ``n`` is exact."""
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (with_amount(facts).groupBy("market")
            .agg(F.count("amount").alias("n"), q.alias("q"))
            .where(F.col("n") > 0)
            .select("market", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_frequent_titles(facts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Titles holding at least ``min_share`` of all fact rows, with their share.

    Counting per title is a combinable aggregate: each task sends one partial
    count per title it saw, so the hot titles this looks for cost nothing extra
    and the shares are exact.
    """
    total = facts.agg(F.count(F.lit(1))).scalar()
    return (facts.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
            .select("id", (F.col("rows") / total).cast("double").alias("est_share"))
            .where(F.col("est_share") >= min_share))
