"""Jobs over a folder of stored tables.

Each function takes a session and the folder holding the tables (one
``<name>.parquet`` per table) and returns a DataFrame.  Jobs whose work
includes writing (the report table, for instance) write into a fresh run folder
under the session's shared checkpoint folder and return what they wrote, read
back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import audits, charts, extract, metrics, payloads, sketches
from marquee.plans import crawl, ingest, page_store
from marquee.plans import loads as load_plan
from marquee.plans import report as report_plan
from marquee.plans.workspace import cut_lineage, new_run_folder, run_suffix
from marquee.sources.tables import DIMENSION_LAKE_SCHEMA, Tables

REPORT_DATE = "2023-06-14"


# ---- report -------------------------------------------------------------------------------

def movie_revenue_report(spark: SparkSession, folder: str, execution_date: str = REPORT_DATE) -> DataFrame:
    """Build the report from the lake tables, write its date partition into a
    report table (created if missing) and return that partition."""
    t = Tables(spark, folder)
    rows = report_plan.build_report(t.revenue_lake, t.movies_lake, execution_date)
    run = new_run_folder(spark, "movie-revenue-report")
    name = report_plan.write_report(spark, rows, execution_date, database=f"reports_{run_suffix(run)}",
                                    database_location=f"{run}/reports.db")
    return report_plan.read_report_partition(spark, name, execution_date)


def movie_revenue_report_versioned(spark: SparkSession, folder: str,
                                   execution_date: str = REPORT_DATE) -> DataFrame:
    """The report over every movies-lake version row, keeping the row multiplication."""
    t = Tables(spark, folder)
    return report_plan.build_report(t.revenue_lake, t.movies_lake, execution_date, dedupe_dimension=False)


def report_partition_rewrite(spark: SparkSession, folder: str, first_date: str = REPORT_DATE,
                             next_date: str = "2023-06-15") -> DataFrame:
    """Run the report for ``first_date`` twice and for ``next_date`` once into one
    new report table; return the whole table.  Each date's partition holds one copy."""
    t = Tables(spark, folder)
    run = new_run_folder(spark, "report-partition-rewrite")
    db, location = f"reports_{run_suffix(run)}", f"{run}/reports.db"
    name = None
    for date in (first_date, first_date, next_date):
        rows = report_plan.build_report(t.revenue_lake, t.movies_lake, date)
        name = report_plan.write_report(spark, rows, date, database=db, database_location=location)
    return spark.table(name)


def report_preview(spark: SparkSession, folder: str, execution_date: str = REPORT_DATE) -> DataFrame:
    """The first twenty report rows by market, then id."""
    t = Tables(spark, folder)
    return report_plan.report_preview(report_plan.build_report(t.revenue_lake, t.movies_lake, execution_date))


def _report_history(spark: SparkSession, folder: str, run_dates: list[dt.date]) -> str:
    t = Tables(spark, folder)
    run = new_run_folder(spark, "report-history")
    return report_plan.publish_history(spark, t.revenue_lake, t.movies_lake, run_dates,
                                       f"reports_{run_suffix(run)}", database_location=f"{run}/reports.db")


def weekly_dates(first: str = "2023-02-18", last: str = "2023-06-03") -> list[dt.date]:
    """Every seventh day from ``first`` to ``last``."""
    start = dt.date.fromisoformat(first)
    return [start + dt.timedelta(weeks=n) for n in range((dt.date.fromisoformat(last) - start).days // 7 + 1)]


def report_history_backfill(spark: SparkSession, folder: str, first: str = "2023-02-18",
                            last: str = "2023-06-03") -> DataFrame:
    """Publish the weekly reports from ``first`` to ``last`` as the lakes stood on
    each run date, into a new report table; return the whole table."""
    return spark.table(_report_history(spark, folder, weekly_dates(first, last)))


def report_history_diff(spark: SparkSession, folder: str, earlier: str = "2023-05-27",
                        later: str = "2023-06-03") -> DataFrame:
    """Publish the reports of two run dates and return how each title's values moved between them."""
    name = _report_history(spark, folder, [dt.date.fromisoformat(date) for date in (earlier, later)])
    return report_plan.report_changes(report_plan.read_report_partition(spark, name, earlier),
                                      report_plan.read_report_partition(spark, name, later))


# ---- lake metrics -------------------------------------------------------------------------

def total_revenue_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """All-time gross and number of chart days per market and title over the whole lake, titled or not."""
    return metrics.total_revenue_per_title(Tables(spark, folder).revenue_lake)


def week_revenue_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """Gross of the eight days ending at the report anchor, per market and titled movie."""
    t = Tables(spark, folder)
    return metrics.week_revenue_per_title(t.revenue_lake, t.movies_lake)


def last_seen_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """Latest chart date per market and title in the fact lake, with the rank on that date."""
    return metrics.last_seen_per_title(Tables(spark, folder).revenue_lake)


def previous_observation(spark: SparkSession, folder: str) -> DataFrame:
    """Every lake fact with the date and rank of the same title's previous appearance in that market."""
    return metrics.previous_observation(Tables(spark, folder).revenue_lake)


def latest_rank_change(spark: SparkSession, folder: str) -> DataFrame:
    """Places each market and title climbed between its last two chart appearances (0 when unknown)."""
    return metrics.latest_rank_change(Tables(spark, folder).revenue_lake)


def latest_dimension_row(spark: SparkSession, folder: str) -> DataFrame:
    """The versioned movies lake reduced to each movie's latest version."""
    return metrics.latest_dimension_row(Tables(spark, folder).movies_lake)


def fact_dimension_join(spark: SparkSession, folder: str) -> DataFrame:
    """Lake facts with their movie's latest title and director; facts without a movie drop out."""
    t = Tables(spark, folder)
    return metrics.fact_dimension_join(t.revenue_lake, t.movies_lake)


def titled_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All-time total per market and title, with the latest title when one is known."""
    t = Tables(spark, folder)
    return metrics.titled_totals(t.revenue_lake, t.movies_lake)


def trailing_week_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The titled lake facts of the eight days ending at the anchor, with parsed amounts."""
    t = Tables(spark, folder)
    return metrics.trailing_week_facts(t.revenue_lake, t.movies_lake)


def report_anchor_date(spark: SparkSession, folder: str) -> DataFrame:
    """The report anchor (latest chart date of a titled fact) and the first date of its window."""
    t = Tables(spark, folder)
    return metrics.report_anchor_date(t.revenue_lake, t.movies_lake)


# ---- chart analytics over the fact table --------------------------------------------------

def revenue_amount_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored fact's gross text parsed to a 64-bit amount, NULL where it is not a number."""
    return charts.revenue_amount_parse(Tables(spark, folder).movie_revenue)


def chart_rank_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Daily charts whose ranks are not 1..n or whose amounts rise as rank falls."""
    return charts.chart_rank_validation(Tables(spark, folder).movie_revenue)


def market_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per market and day: titles charted, total gross, unreadable amounts and the number-one title."""
    return charts.market_daily_totals(Tables(spark, folder).movie_revenue)


def title_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each title's run per market: first and last day, days charted, best rank, gross and gap days."""
    return charts.title_run_summary(Tables(spark, folder).movie_revenue)


def chart_entries_exits(spark: SparkSession, folder: str) -> DataFrame:
    """Titles entering, leaving and staying per market and chart day against the previous chart day."""
    return charts.chart_entries_exits(Tables(spark, folder).movie_revenue)


def weekly_top_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The three titles with the highest summed gross per market and Monday-to-Sunday week."""
    return charts.weekly_top_titles(Tables(spark, folder).movie_revenue)


def week_over_week_change(spark: SparkSession, folder: str) -> DataFrame:
    """The last seven days' gross against the seven before, per market and title."""
    return charts.week_over_week_change(Tables(spark, folder).movie_revenue)


def daily_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each title's share of its market's known gross on each chart day."""
    return charts.daily_revenue_share(Tables(spark, folder).movie_revenue)


def gross_milestone_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The first chart day each market and title's running gross reached one million."""
    return charts.gross_milestone_dates(Tables(spark, folder).movie_revenue)


def director_market_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per director and market: charted titles, their summed gross and chart days."""
    t = Tables(spark, folder)
    return charts.director_market_totals(t.movie_revenue, t.movies)


def chart_run_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per market and title: runs of consecutive chart days, the longest and when it began."""
    return charts.chart_run_streaks(Tables(spark, folder).movie_revenue)


def title_market_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per title: markets charted, first chart day, facts, number-one days and share of all rows."""
    return charts.title_market_spread(Tables(spark, folder).movie_revenue)


def orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Titles that have chart facts but no dimension row, with how much they charted."""
    t = Tables(spark, folder)
    return charts.orphan_facts(t.movie_revenue, t.movies)


def chart_urls_for_range(spark: SparkSession, folder: str, start: str = "2023-06-01",
                         end: str = "2023-06-13") -> DataFrame:
    """The chart page url of every market for every day of an inclusive date range."""
    return charts.chart_urls_for_range(Tables(spark, folder).movie_revenue, start, end)


# ---- audits -------------------------------------------------------------------------------

def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Each lake table's high-water mark (greatest copied date) and row count."""
    t = Tables(spark, folder)
    return audits.high_water_mark({"revenue_lake": t.revenue_lake, "movies_lake": t.movies_lake})


def fact_lake_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Day-by-day comparison of the fact table with its lake copy up to the lake's mark."""
    t = Tables(spark, folder)
    return audits.fact_lake_reconciliation(t.movie_revenue, t.revenue_lake)


def dimension_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's versions in the movies lake and whether its attributes changed."""
    return audits.dimension_version_history(Tables(spark, folder).movies_lake)


def payload_retry_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-over groups pushed more than once and whether the retries changed the payload."""
    return audits.payload_retry_changes(Tables(spark, folder).crawl_payloads)


def refetch_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Urls fetched successfully more than once and whether the page body changed."""
    return audits.refetch_changes(Tables(spark, folder).web_pages)


def page_fetch_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The fetch extraction reads for every stored url, with counts of fetches and failures."""
    return audits.page_fetch_latest(Tables(spark, folder).web_pages)


def late_payload_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-over payloads pushed too late for the streaming loads, with whole hours late."""
    return audits.late_payload_audit(Tables(spark, folder).crawl_payloads)


# ---- approximate summaries ----------------------------------------------------------------

def approx_distinct_titles_per_market(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct titles that charted in each market."""
    return sketches.approx_distinct_titles_per_market(Tables(spark, folder).movie_revenue)


def approx_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile of daily gross per market."""
    return sketches.approx_revenue_quantiles(Tables(spark, folder).movie_revenue)


def approx_frequent_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles holding at least 1% of all chart rows, with their shares."""
    return sketches.approx_frequent_titles(Tables(spark, folder).movie_revenue)


# ---- hand-over payloads and keyed loads ---------------------------------------------------

def fact_payload_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact hand-over payload decoded into one row per record, fields kept as text."""
    return payloads.fact_payload_records(Tables(spark, folder).crawl_payloads)


def dim_payload_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every dimension hand-over payload decoded into one row per record, fields kept as text."""
    return payloads.dim_payload_records(Tables(spark, folder).crawl_payloads)


def payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-over payloads that cannot be decoded, for quarantine and re-crawl."""
    return payloads.payload_rejects(Tables(spark, folder).crawl_payloads)


def fact_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming fact keys that already exist in the fact table or repeat within the batch."""
    t = Tables(spark, folder)
    return load_plan.fact_key_violations(t.movie_revenue, t.crawl_payloads)


def dimension_batch_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the dimension payloads into the stored movies and write the result
    as a new snapshot (with a quarantine of rejects) in a fresh run folder."""
    t = Tables(spark, folder)
    run = new_run_folder(spark, "dimension-batch-upsert")
    return load_plan.upsert_dimension_payloads(spark, t.crawl_payloads, t.movies, f"{run}/movies",
                                               quarantine_path=f"{run}/quarantine")


# ---- stored pages -------------------------------------------------------------------------

CHART_FIRST_DAY = "2023-02-14"
CHART_LAST_DAY = "2023-06-13"
STORED_FACTS_LAST_DAY = "2023-06-10"


def stored_pages(spark: SparkSession, folder: str, parse_tasks: int | None = None) -> DataFrame:
    """The stored pages.  Parsing runs where pages are read; ``parse_tasks`` spreads pages kept in
    fewer files over that many tasks first."""
    pages = Tables(spark, folder).web_pages
    return pages.repartition(parse_tasks) if parse_tasks else pages


def chart_row_extract(spark: SparkSession, folder: str, parse_tasks: int | None = None) -> DataFrame:
    """Rank, day gross cell and release link of every row of every stored chart page."""
    return extract.chart_row_extract(stored_pages(spark, folder, parse_tasks))


def release_title_id(spark: SparkSession, folder: str, parse_tasks: int | None = None) -> DataFrame:
    """The title id each stored release page links to."""
    return extract.release_title_id(stored_pages(spark, folder, parse_tasks))


def title_details_extract(spark: SparkSession, folder: str, parse_tasks: int | None = None) -> DataFrame:
    """Title and director of every stored title page, apostrophes removed."""
    return extract.title_details_extract(stored_pages(spark, folder, parse_tasks))


def chart_facts_from_pages(spark: SparkSession, folder: str, start: str = CHART_FIRST_DAY,
                           end: str = CHART_LAST_DAY, parse_tasks: int | None = None) -> DataFrame:
    """Raw facts from the stored chart pages of ``start`` to ``end``; rejected rows
    are written to a quarantine folder (url, position, reason) in a fresh run folder."""
    pages = stored_pages(spark, folder, parse_tasks)
    flagged = cut_lineage(crawl.flagged_chart_rows(pages, start, end))
    run = new_run_folder(spark, "chart-facts-from-pages")
    crawl.rejected_chart_rows(flagged).write.parquet(f"{run}/quarantine")
    return crawl.accepted_chart_rows(flagged)


def movie_dimension_from_pages(spark: SparkSession, folder: str, start: str = CHART_FIRST_DAY,
                               end: str = CHART_LAST_DAY, parse_tasks: int | None = None) -> DataFrame:
    """Raw dimension records for every title charted on each date, read from the
    stored title pages; rejected titles go to a quarantine folder with a reason."""
    pages = stored_pages(spark, folder, parse_tasks)
    facts = cut_lineage(crawl.chart_facts_from_pages(pages, start, end))
    flagged = cut_lineage(crawl.flagged_title_pairs(facts, pages))
    run = new_run_folder(spark, "movie-dimension-from-pages")
    crawl.rejected_title_pairs(flagged).write.parquet(f"{run}/quarantine")
    return crawl.accepted_title_pairs(flagged)


def dimension_title_drift(spark: SparkSession, folder: str, parse_tasks: int | None = None) -> DataFrame:
    """Movies whose stored title or director no longer matches the current title page."""
    t = Tables(spark, folder)
    return crawl.dimension_title_drift(t.movies, stored_pages(spark, folder, parse_tasks))


def facts_vs_pages_diff(spark: SparkSession, folder: str, start: str = CHART_FIRST_DAY,
                        end: str = STORED_FACTS_LAST_DAY, parse_tasks: int | None = None) -> DataFrame:
    """Stored facts against facts re-extracted from the stored chart pages, for the dates both cover."""
    t = Tables(spark, folder)
    return crawl.facts_vs_pages_diff(t.movie_revenue, stored_pages(spark, folder, parse_tasks), start, end)


def incremental_page_facts(spark: SparkSession, folder: str, start: str = CHART_FIRST_DAY,
                           end: str = CHART_LAST_DAY) -> DataFrame:
    """What every daily run of the crawl added to the chart facts or changed.  The runs are added to a new page
    store month by month; each page is parsed once, by the month that brought it."""
    pages = Tables(spark, folder).web_pages
    store = new_run_folder(spark, "page-store")
    month = F.date_trunc("month", "fetched_at")
    for (first,) in pages.select(month.alias("month")).distinct().orderBy("month").collect():
        page_store.ingest_page_runs(spark, store, pages.where(month == F.lit(first)), start, end)
    return spark.read.schema(page_store.CHANGES).parquet(f"{store}/changes")


def recrawl_queue(spark: SparkSession, folder: str, start: str = CHART_FIRST_DAY, end: str = CHART_LAST_DAY,
                  parse_tasks: int | None = None) -> DataFrame:
    """Needed pages that no fetch has brought in yet, with the chart rows waiting for each."""
    return crawl.recrawl_queue(Tables(spark, folder).movie_revenue, stored_pages(spark, folder, parse_tasks), start, end)


def lake_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the movies lake as headered, compressed, date-partitioned CSV in a
    fresh run folder and read it back with the declared schema."""
    run = new_run_folder(spark, "lake-csv-roundtrip")
    return ingest.csv_roundtrip(spark, Tables(spark, folder).movies_lake, f"{run}/movies_lake_csv",
                                DIMENSION_LAKE_SCHEMA).select(*DIMENSION_LAKE_SCHEMA.names)


# ---- added data-quality checks ------------------------------------------------------------

def revenue_text_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Per market, why stored gross texts do or do not parse."""
    return audits.revenue_text_issues(Tables(spark, folder).movie_revenue)


def payload_replay_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Replayed fact records whose key is stored with a different rank or revenue."""
    t = Tables(spark, folder)
    return load_plan.payload_replay_drift(t.movie_revenue, t.crawl_payloads)


def title_first_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Release rollout: each title's first chart day per market and its lag behind its first market."""
    return charts.title_first_charts(Tables(spark, folder).movie_revenue)
