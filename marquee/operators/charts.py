"""Chart analytics over the keyed fact table ``movie_revenue``.

A *chart* is the rows of one ``(market, crawled_date)``.  Per-title work is keyed
by ``(market, id)``: a title can hold a large share of all rows (a blockbuster
charting in every market), but within one market it has at most one row per
day, so these groups stay small.  Work keyed by ``id`` alone is pre-aggregated
per ``(id, market)`` before it shuffles.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import chart_page_url, week_start
from marquee.operators.facts import join_side, TITLE_KEY, date_range, with_amount

CHART_KEY = ["market", "crawled_date"]


def revenue_amount_parse(facts: DataFrame) -> DataFrame:
    """Every fact with its gross parsed to a 64-bit amount (NULL if not a number)."""
    return with_amount(facts).select("crawled_date", "id", "market", "amount")


def chart_rank_validation(facts: DataFrame) -> DataFrame:
    """Charts whose ranks are not exactly 1..n, or where a better-ranked row
    earned less than a worse-ranked one (both amounts known).

    The order check is a running minimum over strictly better ranks within the
    chart, so it is linear in the chart size (no pairs are formed).
    """
    by_rank = (Window.partitionBy(*CHART_KEY).orderBy("rank")
               .rangeBetween(Window.unboundedPreceding, -1))
    known = F.when(F.col("rank").isNotNull(), F.col("amount"))
    rows = (with_amount(facts)
            .withColumn("better_min", F.min(known).over(by_rank))
            .withColumn("inverted", F.col("better_min") < known))
    charts = rows.groupBy(*CHART_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("rank").alias("ranked"),
        F.count_distinct("rank").alias("distinct_ranks"),
        F.min("rank").alias("lo"),
        F.max("rank").alias("hi"),
        F.max(F.coalesce(F.col("inverted"), F.lit(False)).cast("int")).alias("inverted"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"))
    ranks_ok = ((F.col("ranked") == F.col("n")) & (F.col("distinct_ranks") == F.col("n"))
                & (F.col("lo") == 1) & (F.col("hi") == F.col("n")))
    return (charts.select("market", "crawled_date", "n",
                          F.coalesce(ranks_ok, F.lit(False)).alias("ranks_ok"),
                          (F.col("inverted") == 0).alias("order_ok"),
                          "null_amounts")
            .where(~F.col("ranks_ok") | ~F.col("order_ok")))


def market_daily_totals(facts: DataFrame) -> DataFrame:
    """Per chart: titles, total gross, unreadable amounts and the number-one title."""
    return with_amount(facts).groupBy(*CHART_KEY).agg(
        F.count(F.lit(1)).alias("titles"),
        F.sum("amount").alias("gross"),
        F.count_if(F.col("amount").isNull()).alias("unreadable"),
        F.min(F.when(F.col("rank") == 1, F.col("id"))).alias("top_id"))


def title_run_summary(facts: DataFrame) -> DataFrame:
    """Per market and title: first and last chart day, days, best rank, gross and
    the number of days inside the run on which it did not chart."""
    runs = with_amount(facts).groupBy(*TITLE_KEY).agg(
        F.min("crawled_date").alias("first_date"),
        F.max("crawled_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.min("rank").alias("best_rank"),
        F.sum("amount").alias("gross"),
        F.count_distinct("crawled_date").alias("chart_dates"))
    gap = F.datediff("last_date", "first_date") + 1 - F.col("chart_dates")
    return runs.select("market", "id", "first_date", "last_date", "days", "best_rank", "gross",
                       gap.cast("bigint").alias("gap_days"))


def chart_entries_exits(facts: DataFrame) -> DataFrame:
    """Per market and chart day (except the market's first): titles entering,
    leaving and staying compared with the market's previous chart day.

    A title *stayed* on day D when its own previous appearance is exactly the
    market's previous chart day P.  Titles are first reduced to counts per
    ``(market, D, own previous appearance)``.  On those few rows per market, one
    chain of windows finds P, the count of P and the stayers; no self-join
    recomputes the facts.
    """
    rows = facts.select("market", "id", "crawled_date").repartition(*TITLE_KEY).dropDuplicates()
    own_prev = rows.withColumn(
        "own_prev", F.lag("crawled_date").over(Window.partitionBy(*TITLE_KEY).orderBy("crawled_date")))
    per_prev = (own_prev.groupBy("market", "crawled_date", "own_prev").agg(F.count(F.lit(1)).alias("c"))
                .repartition("market"))
    same_day = Window.partitionBy(*CHART_KEY)
    earlier_days = (Window.partitionBy("market").orderBy(F.unix_date("crawled_date"))
                    .rangeBetween(Window.unboundedPreceding, -1))
    flagged = (per_prev.withColumn("n", F.sum("c").over(same_day))
               .withColumn("previous_date", F.max("crawled_date").over(earlier_days))
               .withColumn("previous_n", F.last("n").over(earlier_days))
               .withColumn("stayed_part", F.when(F.col("own_prev") == F.col("previous_date"), F.col("c"))
                           .otherwise(F.lit(0))))
    days = (flagged.where(F.col("previous_date").isNotNull()).groupBy(*CHART_KEY)
            .agg(F.first("previous_date").alias("previous_date"), F.first("n").alias("n"),
                 F.first("previous_n").alias("previous_n"), F.sum("stayed_part").alias("stayed")))
    return days.select("market", "crawled_date", "previous_date",
                       (F.col("n") - F.col("stayed")).alias("entries"),
                       (F.col("previous_n") - F.col("stayed")).alias("exits"),
                       F.col("stayed").cast("bigint").alias("stayed"))


def weekly_top_titles(facts: DataFrame, places: int = 3) -> DataFrame:
    """Per market and Monday-to-Sunday week, the titles with the highest summed
    gross (ties by id), places 1 to ``places``."""
    weekly = (with_amount(facts).withColumn("week_start", week_start("crawled_date"))
              .groupBy("market", "week_start", "id").agg(F.sum("amount").alias("week_gross"))
              .where(F.col("week_gross").isNotNull()))
    w = Window.partitionBy("market", "week_start").orderBy(F.desc("week_gross"), F.asc("id"))
    return (weekly.withColumn("place", F.row_number().over(w)).where(F.col("place") <= places)
            .select("market", "week_start", F.col("place").cast("int"), "id", "week_gross"))


def week_over_week_change(facts: DataFrame) -> DataFrame:
    """Per market and title: gross of the last seven days against the seven
    before, ending at the table's latest chart date.

    The end date is read first (one column, one value) and the fourteen days
    are then read with literal bounds that reach the scan.
    """
    end = facts.agg(F.max("crawled_date")).first()[0]
    if end is None:
        return facts.sparkSession.createDataFrame(
            [], "market string, id string, this_week bigint, last_week bigint, change double")
    d = F.col("crawled_date")
    this_week = d >= F.lit(end - _dt.timedelta(days=6))
    last_week = d <= F.lit(end - _dt.timedelta(days=7))
    window = date_range(facts, end - _dt.timedelta(days=13), end)
    sums = (with_amount(window).groupBy(*TITLE_KEY).agg(
        F.sum(F.when(this_week, F.col("amount"))).alias("this_week"),
        F.sum(F.when(last_week, F.col("amount"))).alias("last_week")))
    change = F.when(F.col("last_week") != 0, F.col("this_week") / F.col("last_week") - 1)
    return sums.select("market", "id", "this_week", "last_week", change.cast("double").alias("change"))


def daily_revenue_share(facts: DataFrame) -> DataFrame:
    """Each fact's share of its chart's known gross.

    Chart totals are a combinable aggregate joined back on the chart key; unlike
    a window, the join lets adaptive execution split an oversized chart across
    tasks.
    """
    rows = with_amount(facts)
    totals = rows.groupBy(*CHART_KEY).agg(F.sum("amount").alias("chart_total"))
    share = F.when(F.col("chart_total") != 0, F.col("amount") / F.col("chart_total"))
    return (rows.join(join_side(totals), CHART_KEY, "left")
            .select("market", "crawled_date", "id", "amount", share.cast("double").alias("share")))


def gross_milestone_dates(facts: DataFrame, milestone: int = 1_000_000) -> DataFrame:
    """Per market and title, the first chart day its running gross reached
    ``milestone``, how many chart days that took and the running gross then."""
    w = Window.partitionBy(*TITLE_KEY).orderBy("crawled_date").rowsBetween(Window.unboundedPreceding, 0)
    running = (with_amount(facts)
               .withColumn("running", F.sum(F.coalesce("amount", F.lit(0))).over(w))
               .withColumn("n", F.count(F.lit(1)).over(w)))
    reached = running.where(F.col("running") >= milestone)
    first = reached.groupBy(*TITLE_KEY).agg(
        F.min_by(F.struct("crawled_date", "n", "running"), "crawled_date").alias("v"))
    return first.select("market", "id", F.col("v.crawled_date").alias("reached_on"),
                        F.col("v.n").alias("days_to_reach"), F.col("v.running").alias("gross_then"))


def director_market_totals(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Per director and market: charted titles, their gross and chart days.

    Facts are reduced to one row per ``(id, market)`` before meeting the
    dimension, so a title charting everywhere arrives as one row per market.
    """
    per_title = with_amount(facts).groupBy("id", "market").agg(
        F.sum("amount").alias("gross"), F.count(F.lit(1)).alias("chart_days"))
    directors = (movies.where(F.col("director").isNotNull() & F.col("movie_id").isNotNull())
                 .select(F.col("movie_id").alias("id"), "director").dropDuplicates(["id"]))
    return (per_title.join(directors, "id").groupBy("director", "market").agg(
        F.count_distinct("id").alias("titles"),
        F.sum("gross").alias("gross"),
        F.sum("chart_days").alias("chart_days")))


def chart_run_streaks(facts: DataFrame) -> DataFrame:
    """Per market and title: number of runs of consecutive calendar days, the
    longest run's length and its first day (ties: earliest)."""
    days = facts.select(*TITLE_KEY, "crawled_date").repartition(*TITLE_KEY).dropDuplicates()
    w = Window.partitionBy(*TITLE_KEY).orderBy("crawled_date")
    islands = (days.withColumn("island", F.date_sub("crawled_date", F.row_number().over(w)))
               .groupBy(*TITLE_KEY, "island").agg(F.count(F.lit(1)).alias("length"),
                                                  F.min("crawled_date").alias("start")))
    longest = F.min_by(F.struct("length", "start"), F.struct(-F.col("length"), F.col("start")))
    return (islands.groupBy(*TITLE_KEY).agg(F.count(F.lit(1)).alias("streaks"), longest.alias("v"))
            .select("market", "id", "streaks", F.col("v.length").cast("bigint").alias("longest"),
                    F.col("v.start").alias("longest_start")))


def title_market_spread(facts: DataFrame) -> DataFrame:
    """Per title across markets: markets charted, first chart day, facts,
    number-one days and the title's share of all fact rows.

    Pre-aggregated per ``(id, market)`` first, so a title charting in every
    market reaches the final shuffle as one row per market and task.
    """
    total = facts.agg(F.count(F.lit(1))).scalar()
    per_market = facts.groupBy("id", "market").agg(
        F.min("crawled_date").alias("first_date"), F.count(F.lit(1)).alias("facts"),
        F.count_if(F.col("rank") == 1).alias("number_ones"))
    return (per_market.groupBy("id").agg(
        F.count(F.lit(1)).alias("markets"), F.min("first_date").alias("first_date"),
        F.sum("facts").alias("facts"), F.sum("number_ones").alias("number_ones"))
        .withColumn("share_of_rows", (F.col("facts") / total).cast("double")))


def orphan_facts(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Titles with chart facts but no dimension row: facts, markets, first and
    last chart day.  Aggregated per title before the anti-join."""
    per_market = facts.groupBy("id", "market").agg(
        F.count(F.lit(1)).alias("facts"), F.min("crawled_date").alias("first_date"),
        F.max("crawled_date").alias("last_date"))
    per_title = per_market.groupBy("id").agg(
        F.sum("facts").alias("facts"), F.count(F.lit(1)).alias("markets"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    known = movies.select(F.col("movie_id").alias("id")).where(F.col("id").isNotNull())
    return per_title.join(known, "id", "left_anti")


def chart_urls_for_range(facts: DataFrame, start: str | _dt.date, end: str | _dt.date) -> DataFrame:
    """The chart page url of every market for every day of ``[start, end]``.

    Each distinct market expands to its own days (no join), so the output is
    spread over the market partitions.
    """
    days = F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))
    return (facts.select("market").where(F.col("market").isNotNull()).distinct()
            .select("market", days.alias("crawled_date"))
            .withColumn("chart_url", chart_page_url("crawled_date", "market")))


def title_first_charts(facts: DataFrame) -> DataFrame:
    """Release rollout: per title and market, the first chart day there and how
    many days after the title's first chart day anywhere it came.

    First days are combinable minima per ``(id, market)``; the earliest per title
    is a second aggregate over those, joined back on the title.  A window over
    the title is avoided: for a title charting everywhere it would put every
    market's row into one task.
    """
    per_market = facts.groupBy("id", "market").agg(F.min("crawled_date").alias("first_date"))
    per_title = per_market.groupBy("id").agg(F.min("first_date").alias("title_first_date"))
    return (per_market.join(join_side(per_title), "id")
            .select("id", "market", "first_date",
                    F.datediff("first_date", "title_first_date").cast("int").alias("days_after_first_market")))
