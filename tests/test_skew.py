"""A lake where one group of exact copies holds two thirds of the rows (made up
for this test): results stay exact and copies are combined before the shuffle."""

from pyspark.sql import functions as F

from marquee.operators import metrics
from marquee.plans import report

NORMAL_ROWS = 35_000   # (market, id, date) unique: 50 ids x 7 markets x 100 dates
HOT_COPIES = 70_000    # one row repeated, spread over many input partitions


def _lakes(spark):
    i = F.col("id")
    normal = (spark.range(NORMAL_ROWS)
              .select(F.lit(1).alias("rank"), F.lit("1,000").alias("revenue"),
                      F.date_add(F.lit("2023-01-01").cast("date"), (i / 350).cast("int")).alias("crawled_date"),
                      F.concat(F.lit("tt"), F.lpad(((i % 350) % 50).cast("string"), 2, "0")).alias("id"),
                      F.concat(F.lit("M"), ((i % 350) % 7).cast("string")).alias("market")))
    hot = (spark.range(0, HOT_COPIES, 1, 16)
           .select(F.lit(1).alias("rank"), F.lit("5,000").alias("revenue"),
                   F.lit("2023-04-09").cast("date").alias("crawled_date"), F.lit("tthot").alias("id"),
                   F.lit("M0").alias("market")))
    facts = normal.unionByName(hot).withColumns(
        {"year": F.year("crawled_date"), "month": F.month("crawled_date"), "day": F.dayofmonth("crawled_date")})
    movies = (facts.select(F.col("id").alias("movie_id")).distinct()
              .select(F.col("movie_id").alias("title"), "movie_id", F.lit("u").alias("url"),
                      F.lit("d").alias("director"), F.lit("2023-04-10").cast("date").alias("crawled_date"),
                      F.lit(2023).alias("year"), F.lit(4).alias("month"), F.lit(10).alias("day")))
    return facts, movies


def test_hot_copies_count_once(spark):
    facts, movies = _lakes(spark)
    totals = {(r.market, r.id): (r.total_revenue, r.days) for r in metrics.total_revenue_per_title(facts).collect()}
    assert totals[("M0", "tthot")] == (5000, 1)
    assert len(totals) == 351 and all(v == (100_000, 100) for k, v in totals.items() if k[1] != "tthot")
    rows = {(r.market, r.id): (r.total_revenue, r.week_revenue, r.rank_change)
            for r in report.build_report(facts, movies, "2023-04-11").collect()}
    assert rows[("M0", "tthot")] == (5000, 5000, 0)
    assert all(v == (100_000, 8000, 0) for k, v in rows.items() if k[1] != "tthot") and len(rows) == 351


def test_a_hot_title_is_split_in_dimension_joins(spark):
    """With broadcasts off, adaptive execution must split the hot title's facts."""
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
           "spark.sql.adaptive.coalescePartitions.enabled": "false"}  # a partition written by one task cannot be split
    before = {key: spark.conf.get(key, None) for key in low}
    i = F.col("id")
    facts = spark.range(0, 60_000, 1, 8).select(
        F.lit(1).alias("rank"), i.cast("string").alias("revenue"), F.lit("2023-04-09").cast("date").alias("crawled_date"),
        F.when(i % 2 == 0, "tthot").otherwise(F.concat(F.lit("tt"), (i % 500).cast("string"))).alias("id"), F.lit("M").alias("market"))
    _, movies = _lakes(spark)
    try:
        for key, value in low.items():
            spark.conf.set(key, value)
        joined = metrics.fact_dimension_join(facts, movies)
        assert joined.count() >= 30_000
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
