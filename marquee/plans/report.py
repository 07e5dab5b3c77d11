"""The daily movie revenue report.

Per market and titled movie: the all-time gross, the gross of the trailing
window (the anchor date and the seven days before it: eight dates), and how many
places the title climbed between its last two chart appearances, stamped with
the run date and written to a table partitioned by ``year/month/day``.

The anchor is the latest chart date among facts that have a dimension row.  The
run date only labels the output.

Plan shape: exact copies in the lake are removed with map-side combining.  Then
one exchange on ``(market, id)`` serves the per-date reduction, the rank window
and the per-title aggregate.  The anchor is a scalar subquery over a two-column,
pre-aggregated scan.  Titles join after aggregation, when there is one row per
market and title left.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import run_date_parts
from marquee.operators.facts import (TITLE_KEY, anchor_date, daily_title_facts, dealt_distinct,
                                     distinct_facts, join_side, latest_dimension_rows, latest_rank_change_column,
                                     with_amount, with_previous_observation)
from marquee.plans.workspace import cut_lineage
from marquee.session import parallelism
from marquee.sources.tables import FACT_COLUMNS, REPORT_SCHEMA, ensure_table

REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]
REPORT_VALUE_COLUMNS = REPORT_COLUMNS[:6]

#: Facts that a task of the report history sorts at once.  It bounds a task's memory, however long the lake is.
HISTORY_TASK_FACTS = 500_000


def _per_title(revenue_lake: DataFrame, movies_lake: DataFrame, lookback_days: int) -> DataFrame:
    anchor = anchor_date(revenue_lake, movies_lake)
    facts = daily_title_facts(with_amount(distinct_facts(revenue_lake.select(*FACT_COLUMNS))))
    flagged = (with_previous_observation(facts)
               .withColumn("window_age", F.date_diff(anchor, F.col("crawled_date")))
               .withColumn("in_window", F.col("window_age").between(0, lookback_days)))
    return (flagged.groupBy(*TITLE_KEY)
            .agg(F.sum("amount").alias("total_revenue"),
                 F.sum(F.when(F.col("in_window"), F.col("amount"))).alias("week_revenue"),
                 F.max(F.col("in_window").cast("int")).alias("active"),
                 latest_rank_change_column().alias("rank_change"))
            .where(F.col("active") == 1)
            .drop("active"))


def build_report(revenue_lake: DataFrame, movies_lake: DataFrame, execution_date: str | _dt.date,
                 lookback_days: int = 7, dedupe_dimension: bool = True) -> DataFrame:
    """The report rows for one run date.

    ``dedupe_dimension=False`` keeps every version row of the movies lake (the
    versioned report): a movie with *k* versions yields *k* rows, each carrying
    its own title and *k* times the window gross.
    """
    per_title = _per_title(revenue_lake, movies_lake, lookback_days)
    if dedupe_dimension:
        titles = latest_dimension_rows(movies_lake).select(F.col("movie_id").alias("id"), "title")
        joined = per_title.join(titles, "id", "inner")
    else:
        versions = (movies_lake.where(F.col("movie_id").isNotNull())
                    .select(F.col("movie_id").alias("id"), "title")
                    .withColumn("k", F.count(F.lit(1)).over(Window.partitionBy("id"))))
        joined = (per_title.join(versions, "id", "inner")
                  .withColumn("week_revenue", F.col("week_revenue") * F.col("k")))
    return (joined.withColumns(run_date_parts(execution_date))
            .select(*REPORT_COLUMNS)
            .withColumn("rank_change", F.col("rank_change").cast("int")))


def ensure_report_table(spark: SparkSession, database: str, table: str,
                        database_location: str | None = None, file_format: str = "parquet") -> str:
    """Create the report database and table if missing; return the qualified name."""
    location = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location}")
    return ensure_table(spark, f"`{database}`.`{table}`", REPORT_SCHEMA, ["year", "month", "day"],
                        file_format=file_format)


def write_report(spark: SparkSession, report: DataFrame, execution_date: str | _dt.date,
                 database: str = "reports", table: str = "movies",
                 database_location: str | None = None, mode: str = "overwrite") -> str:
    """Write one run's rows into its date partition.

    ``mode="overwrite"`` replaces only that run date's partition (a static
    partition spec), so rerunning a date never duplicates it and never touches
    other dates; ``mode="append"`` adds the rows to whatever the partition holds.
    """
    name = ensure_report_table(spark, database, table, database_location)
    d = _dt.date.fromisoformat(str(execution_date))
    view = f"report_rows_{database}_{table}".replace("`", "")
    report.select(*REPORT_VALUE_COLUMNS).createOrReplaceTempView(view)
    verb = "OVERWRITE" if mode == "overwrite" else "INTO"
    spark.sql(f"INSERT {verb} TABLE {name} PARTITION (year='{d.year:04d}', month='{d.month:02d}', "
              f"day='{d.day:02d}') SELECT {', '.join(REPORT_VALUE_COLUMNS)} FROM `{view}`")
    spark.catalog.dropTempView(view)
    return name


def on_run_date(execution_date: str | _dt.date) -> Column:
    """Whether a report row is in the partition of one run date."""
    parts = run_date_parts(execution_date)
    return (F.col("year") == parts["year"]) & (F.col("month") == parts["month"]) & (F.col("day") == parts["day"])


def read_report_partition(spark: SparkSession, table_name: str, execution_date: str | _dt.date) -> DataFrame:
    """The rows of one run date, read back from the report table."""
    return spark.table(table_name).where(on_run_date(execution_date))


def _anchors(facts: DataFrame, movies_lake: DataFrame, run_dates: list[_dt.date], tasks: int) -> list[tuple[_dt.date, _dt.date]]:
    """Each run date with its anchor: the latest chart date up to it of a title that had a dimension row by then."""
    titled = (movies_lake.where(F.col("movie_id").isNotNull()).groupBy(F.col("movie_id").alias("id"))
              .agg(F.min("crawled_date").alias("titled_from")))
    dates = dealt_distinct(facts.select("id", "crawled_date"), tasks).join(titled, "id")
    known = (dates.groupBy(F.greatest("crawled_date", "titled_from").alias("known_from"))
             .agg(F.max("crawled_date").alias("latest")).where("known_from IS NOT NULL").collect())  # a row a day
    found = [(date, max((row["latest"] for row in known if row["known_from"] <= date), default=None)) for date in run_dates]
    return [(date, anchor) for date, anchor in found if anchor]


def build_history(revenue_lake: DataFrame, movies_lake: DataFrame, run_dates: list[_dt.date],
                  lookback_days: int = 7) -> DataFrame:
    """The report rows of many run dates, each as the lakes stood on its date, in one pass over the lakes.

    A title's total on a run date is its running total at its last chart day before, so totals are read
    off where they change; the same day gives the window's gross and the rank change.  Nothing is
    computed once for each run date but the rows of its report.
    """
    latest = max(run_dates, default=None)
    facts = revenue_lake.select(*FACT_COLUMNS).where(F.col("crawled_date") <= F.lit(latest))
    versions = movies_lake.where(F.col("crawled_date") <= F.lit(latest))
    tasks = max(parallelism(facts.sparkSession), -(-facts.count() // HISTORY_TASK_FACTS))
    anchors = _anchors(facts, versions, run_dates, tasks)
    runs = F.array(*[F.struct(F.lit(date).alias("date"), F.lit(anchor).alias("anchor")) for date, anchor in anchors])
    if not anchors:
        runs = runs.cast("array<struct<date:date,anchor:date>>")

    def during(first: str, after: str, also=lambda run: F.lit(True)):
        """The run dates from ``first`` on and before ``after``."""
        return F.explode(F.filter(runs, lambda run: (run["date"] >= F.col(first)) & also(run)
                                  & (F.col(after).isNull() | (run["date"] < F.col(after)))))

    # All windows have one order, so facts are sorted once, before the lists of recent days are added.
    title = Window.partitionBy(*TITLE_KEY).orderBy("crawled_date")
    recent = F.expr("collect_list(CASE WHEN amount IS NOT NULL THEN struct(crawled_date, amount) END) OVER (PARTITION BY "
                    f"{', '.join(TITLE_KEY)} ORDER BY crawled_date RANGE BETWEEN {int(lookback_days)} PRECEDING AND CURRENT ROW)")
    daily = (with_previous_observation(daily_title_facts(with_amount(distinct_facts(facts, tasks))))
             .withColumn("total_revenue", F.sum("amount").over(title))
             .withColumn("next_date", F.lead("crawled_date").over(title))
             .withColumn("recent", recent))
    in_window = lambda date, run: date >= F.date_sub(run["anchor"], lookback_days)
    reported = daily.select("*", during("crawled_date", "next_date", lambda run: in_window(F.col("crawled_date"), run)).alias("run"))
    week = F.aggregate(F.filter("recent", lambda day: in_window(day["crawled_date"], F.col("run"))), F.lit(None).cast("long"),
                       lambda total, day: F.coalesce(total, F.lit(0).cast("long")) + day["amount"])
    change = F.coalesce(F.col("previous_rank") - F.col("rank"), F.lit(0)).cast("int")
    rows = reported.select(*TITLE_KEY, "total_revenue", week.alias("week_revenue"), change.alias("rank_change"),
                           F.col("run.date").alias("run_date"))

    version = Window.partitionBy("id").orderBy("crawled_date")
    named = (versions.where(F.col("movie_id").isNotNull()).groupBy(F.col("movie_id").alias("id"), "crawled_date")
             .agg(F.min(F.struct(F.col("title").isNull(), "title")).alias("first"))
             .select("id", "crawled_date", "first.title", F.lead("crawled_date").over(version).alias("next_date")))
    titles = named.select("id", "title", during("crawled_date", "next_date").alias("run")).select(
        "id", F.col("run.date").alias("run_date"), "title")
    parts = {name: F.date_format("run_date", form) for name, form in (("year", "yyyy"), ("month", "MM"), ("day", "dd"))}
    return rows.join(join_side(titles), ["id", "run_date"]).withColumns(parts).select(*REPORT_COLUMNS)


def publish_history(spark: SparkSession, revenue_lake: DataFrame, movies_lake: DataFrame,
                    run_dates: list[_dt.date], database: str = "reports", table: str = "movies",
                    database_location: str | None = None) -> str:
    """Publish the report of every run date as the lakes stood then; return the table's name.

    Rows dated after a run date never influence its report.  Each date has a partition of its own,
    so dates may be published in any order, or again.
    """
    rows = cut_lineage(build_history(revenue_lake, movies_lake, run_dates), partition_by=["year", "month", "day"])
    for date in run_dates:
        write_report(spark, rows.where(on_run_date(date)), date, database, table, database_location)
    return ensure_report_table(spark, database, table, database_location)


def restate_history(spark: SparkSession, revenue_lake: DataFrame, movies_lake: DataFrame, run_dates: list[_dt.date],
                    database: str, table: str = "movies", database_location: str | None = None) -> DataFrame:
    """Bring published reports up to date with a lake that has got late rows; return every restated figure.

    Only the partitions of run dates whose figures differ are written.  The rows returned have ``change``:
    whether the new report alone lists a market and title ('added'), the old one alone ('removed'), or both.
    """
    name = ensure_report_table(spark, database, table, database_location)
    place = ["year", "month", "day", *TITLE_KEY]
    values = {"total": "total_revenue", "week": "week_revenue", "rank_change": "rank_change"}

    def side(report: DataFrame, when: str) -> DataFrame:
        return report.select(*place, F.lit(True).alias(when), *[F.col(c).alias(f"{v}_{when}") for v, c in values.items()])

    new = cut_lineage(build_history(revenue_lake, movies_lake, run_dates), partition_by=["year", "month", "day"])
    dates = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
    old = spark.table(name).where(dates.isin(run_dates))
    same = F.lit(True)
    for value in values:
        same = same & F.col(f"{value}_before").eqNullSafe(F.col(f"{value}_after"))
    change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
              .when(~same, "changed").alias("change"))
    moved = [F.col(f"{value}_{when}") for value in values for when in ("before", "after")]
    changes = cut_lineage(side(old, "before").join(side(new, "after"), place, "full_outer")
                          .select(*place, change, *moved).where(F.col("change").isNotNull()))
    restated = {tuple(row) for row in changes.select("year", "month", "day").distinct().collect()}
    for date in run_dates:
        if (f"{date:%Y}", f"{date:%m}", f"{date:%d}") in restated:
            write_report(spark, new.where(on_run_date(date)), date, database, table, database_location)
    return changes


def report_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """How the values of every market and title moved between two report partitions.

    A pair that only one partition lists has NULL for the other's values and for the moves.
    """
    def side(report: DataFrame, when: str) -> DataFrame:
        return report.select(*TITLE_KEY, F.lit(True).alias(f"in_{when}"), F.col("title").alias(f"title_{when}"),
                             F.col("total_revenue").alias(f"total_{when}"),
                             F.col("week_revenue").alias(f"week_{when}"),
                             F.col("rank_change").alias(f"rank_change_{when}"))

    moves = [column for name in ("total", "week", "rank_change")
             for column in (F.col(f"{name}_earlier"), F.col(f"{name}_later"),
                            (F.col(f"{name}_later") - F.col(f"{name}_earlier")).alias(f"{name}_moved"))]
    return (side(earlier, "earlier").join(side(later, "later"), TITLE_KEY, "full_outer")
            .select(*TITLE_KEY,
                    F.when(F.col("in_later"), F.col("title_later")).otherwise(F.col("title_earlier")).alias("title"),
                    F.coalesce("in_earlier", F.lit(False)).alias("in_earlier"),
                    F.coalesce("in_later", F.lit(False)).alias("in_later"), *moves))


def report_preview(report: DataFrame, rows: int = 20) -> DataFrame:
    """The first ``rows`` report rows ordered by market, then id (code point order)."""
    return report.orderBy("market", "id").limit(rows)
