"""A store of what was extracted from web pages, so that each page is parsed once.

Every run of the crawl adds its new pages: they are parsed where they are read, and their chart
rows, title links and title details are kept, with the narrow columns of every fetch.
All page jobs take :func:`read_page_store` in place of the pages.

A run counts once it is listed in the store's log, which is written last.  What a stopped run left
is never read, and its pages are parsed by the next one.

The store also tells how the facts changed from run to run.  A chart row gives a fact while its
page and its release page are the latest fetches of their urls; where those spans of time
begin, end or meet, the facts change.  A row whose release page comes later waits
for it in the store.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import chart_page_link, chart_page_market, strip_currency_symbol, url_path_segment
from marquee.operators import extract
from marquee.operators.audits import OK_STATUS
from marquee.plans import crawl
from marquee.plans.loads import read_or_create
from marquee.plans.workspace import cut_lineage

TABLES = {
    "fetches": "page_id long, url string, fetched_at timestamp_ntz, status int",
    "charts": "page_id long, url string, position int, rank string, revenue_cell string, href string",
    "releases": "page_id long, url string, link string",
    "titles": "page_id long, url string, title string, director string",
}
LOG_SCHEMA = "run string, pages long"
CHANGES = ("run_date date, market string, crawled_date string, position int, change string, rank string, revenue string, "
           "id string")
FACT_PLACE = ["market", "crawled_date", "position"]


def _finished_runs(spark: SparkSession, store: str) -> list[str]:
    log = read_or_create(spark, f"{store}/log", spark.createDataFrame([], LOG_SCHEMA).schema)
    return [row["run"] for row in log.select("run").collect()]  # one row for each run of the crawl


def read_page_store(spark: SparkSession, store: str) -> extract.PageExtracts:
    """Everything extracted so far, for any job that takes pages."""
    runs = _finished_runs(spark, store)
    tables = []
    for name, schema in TABLES.items():
        rows = (spark.read.schema(f"{schema}, run string").parquet(f"{store}/{name}").where(F.col("run").isin(runs)) if runs
                else spark.createDataFrame([], schema))
        tables.append(rows.drop("run"))
    return extract.PageExtracts(*tables)


def add_pages(spark: SparkSession, store: str, pages: DataFrame) -> int:
    """Parse the pages that the store does not hold yet and add them; return how many there were.

    New pages are found on their ids alone.  The bounds of those ids then reach the scan of the bodies,
    so files and row groups of earlier fetches are not read again.
    """
    if _finished_runs(spark, store):
        known = read_page_store(spark, store).fetches.select("page_id")
        new = cut_lineage(pages.select("page_id").join(known, "page_id", "left_anti"))
        first, last, count = new.agg(F.min("page_id"), F.max("page_id"), F.count(F.lit(1))).first()
        if not count:
            return 0
        pages = pages.where(F.col("page_id").between(first, last))
        if pages.count() != count:
            pages = pages.join(new, "page_id", "left_semi")
    else:
        count = pages.count()
    run = uuid.uuid4().hex
    found = extract.page_extracts(pages)
    for name in TABLES:
        getattr(found, name).write.parquet(f"{store}/{name}/run={run}")
    spark.createDataFrame([(run, count)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/log")
    return count


def _spans(fetches: DataFrame) -> DataFrame:
    """From which run on each fetch is its url's latest successful one, and until which run."""
    latest = (fetches.where(F.col("status") == OK_STATUS).groupBy("url", F.to_date("fetched_at").alias("since"))
              .agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")))
    return latest.select("page_id", "since", F.lead("since").over(Window.partitionBy("url").orderBy("since")).alias("until"))


def fact_spans(pages: extract.PageExtracts, start: str | _dt.date, end: str | _dt.date,
               after: _dt.date | None = None) -> DataFrame:
    """Every raw fact of the chart days ``start`` to ``end`` with the first run that gives it (``since``) and the
    first that no longer does (``until``, NULL for facts that hold now).

    With ``after``, only the rows that pages fetched after that date can change.
    """
    charts = crawl.chart_pages_in_range(pages, start, end).charts.withColumn("release", chart_page_link("href"))
    releases = pages.releases
    if after is not None:
        new = (pages.fetches.where((F.col("status") == OK_STATUS) & (F.to_date("fetched_at") > F.lit(after)))
               .select("url").distinct())
        linking = charts.join(new.withColumnRenamed("url", "release"), "release", "left_semi").select("url")
        charts = charts.join(new.unionByName(linking).distinct(), "url", "left_semi")
    spans = _spans(pages.fetches)
    rows = (charts.join(spans, "page_id").where(F.col("rank").isNotNull() & F.col("revenue_cell").isNotNull())
            .select(chart_page_market("url").alias("market"), crawl.dated_page_day("url").alias("crawled_date"), "position",
                    "rank", strip_currency_symbol("revenue_cell").alias("revenue"), "release", "since", "until"))
    titles = (releases.join(spans, "page_id").withColumn("id", url_path_segment("link", 4)).where(F.col("id").isNotNull())
              .select(F.col("url").alias("release"), "id", F.col("since").alias("from"), F.col("until").alias("to")))
    return (rows.join(titles, "release")
            .select(*FACT_PLACE, "rank", "revenue", "id", F.greatest("since", "from").alias("since"),
                    F.least("until", "to").alias("until"))
            .where(F.col("until").isNull() | (F.col("since") < F.col("until"))))


def fact_changes(spans: DataFrame, after: _dt.date | None = None) -> DataFrame:
    """What each run (after ``after``) added, removed or changed, from :func:`fact_spans`."""
    place = Window.partitionBy(*FACT_PLACE).orderBy("since")
    fact = F.struct("rank", "revenue", "id")
    follows = F.lag("until").over(place) == F.col("since")
    begin = (F.when(follows & (F.lag(fact).over(place) == fact), F.lit(None))
             .when(follows, F.lit("changed")).otherwise(F.lit("added")))
    next_ = F.lead("since").over(place)
    end = F.when(F.col("until").isNotNull() & (next_.isNull() | (next_ > F.col("until"))), F.lit("removed"))
    both = spans.select("*", begin.alias("begin"), end.alias("end"))
    begun = both.where(F.col("begin").isNotNull()).select(F.col("since").alias("run_date"), *FACT_PLACE,
                                                          F.col("begin").alias("change"), "rank", "revenue", "id")
    none = [F.lit(None).cast("string").alias(name) for name in ("rank", "revenue", "id")]
    ended = both.where(F.col("end").isNotNull()).select(F.col("until").alias("run_date"), *FACT_PLACE,
                                                        F.col("end").alias("change"), *none)
    changes = begun.unionByName(ended)
    return changes if after is None else changes.where(F.col("run_date") > F.lit(after))


def ingest_page_runs(spark: SparkSession, store: str, pages: DataFrame, start: str | _dt.date,
                     end: str | _dt.date) -> DataFrame:
    """Add the pages of one or more daily runs and append what each run changed to the store's
    ``changes``; return these changes.  Runs come in order of their fetch dates."""
    before = read_page_store(spark, store).fetches.agg(F.to_date(F.max("fetched_at"))).first()[0]
    add_pages(spark, store, pages)
    changes = cut_lineage(fact_changes(fact_spans(read_page_store(spark, store), start, end, before), before))
    changes.write.mode("append").parquet(f"{store}/changes")
    return changes


def waiting_rows(pages: extract.PageExtracts, start: str | _dt.date, end: str | _dt.date) -> DataFrame:
    """Chart rows that give no fact yet, with the reason (url, position, reason)."""
    return crawl.rejected_chart_rows(crawl.flagged_chart_rows(pages, start, end))
