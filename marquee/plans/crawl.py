"""From stored pages to raw facts and dimension records.

Daily chart pages give one raw fact per chart row.  Each row's release link is
followed to its release page, which links to the title page; the title id is
read from that link.  Title pages give the movie's title and director.  Links
are followed with equi-joins on the url *after* extraction, so only short text
columns meet in a join; the pages are parsed where they are read.

Rows that cannot be completed (a missing cell, a release page never fetched, a
title page without a director...) are returned separately with a reason so the
caller can quarantine them; they never fail the whole day.

``pages`` are stored pages, parsed by the job, or the rows that a page store has already
extracted from them (:mod:`marquee.plans.page_store`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import (CHART_DATE_PREFIX, chart_page_link, chart_page_market, integer_text,
                                       iso_date, strip_apostrophes, strip_currency_symbol,
                                       title_page_url)
from marquee.operators import extract
from marquee.operators.audits import OK_STATUS
from marquee.operators.charts import chart_urls_for_range
from marquee.operators.extract import Pages
from marquee.plans.workspace import cut_lineage
from marquee.sources.tables import FACT_COLUMNS


def dated_page_day(url: str) -> Column:
    """The date text of a chart page that :func:`chart_pages_in_range` lets through."""
    return F.substring(url, len(CHART_DATE_PREFIX) + 1, 10)


def chart_pages_in_range(pages: Pages, start: str | _dt.date, end: str | _dt.date) -> Pages:
    """Stored chart pages whose url date lies in ``[start, end]``.

    The bounds are those of the url, which sorts like the ISO date in it, so Parquet row-group statistics
    skip pages outside the range.  What is left to test of a url is whether it has a date at all.
    """
    first = _dt.date.fromisoformat(str(start))
    after = _dt.date.fromisoformat(str(end)) + _dt.timedelta(days=1)
    return pages.where((F.col("url") >= F.lit(f"{CHART_DATE_PREFIX}{first.isoformat()}"))
                       & (F.col("url") < F.lit(f"{CHART_DATE_PREFIX}{after.isoformat()}"))
                       & (F.substring("url", len(CHART_DATE_PREFIX) + 11, 1) == "/") & iso_date(dated_page_day("url")).isNotNull())


def flagged_chart_rows(pages: Pages, start: str | _dt.date, end: str | _dt.date, read_once: bool = False) -> DataFrame:
    """Every row of the chart pages dated ``start`` to ``end`` (both included),
    followed to its title id, with a ``reason`` that is NULL for a complete row.

    Extracted rows are stored, so that using the result twice parses no page again; ``read_once`` saves that."""
    rows = extract.chart_row_extract(chart_pages_in_range(pages, start, end), CHART_DATE_PREFIX)
    rows = (rows.withColumn("crawled_date", dated_page_day("url"))
            .withColumn("market", chart_page_market("url"))
            .withColumn("link", chart_page_link("href")))
    if not read_once:
        rows = cut_lineage(rows)
    releases = extract.release_title_id(pages).select(F.col("url").alias("link"), F.col("id"),
                                                               F.lit(True).alias("release_found"))
    linked = rows.join(releases, "link", "left")
    reason = (F.when(F.col("rank").isNull(), "missing rank cell")
              .when(F.col("revenue_cell").isNull(), "missing money cell")
              .when(F.col("href").isNull(), "missing release link")
              .when(F.col("release_found").isNull(), "release page not stored")
              .when(F.col("id").isNull(), "no title id on release page"))
    return linked.withColumn("reason", reason)


def accepted_chart_rows(flagged: DataFrame) -> DataFrame:
    return (flagged.where(F.col("reason").isNull())
            .select("market", "crawled_date", "position", "rank",
                    strip_currency_symbol("revenue_cell").alias("revenue"), "id"))


def rejected_chart_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("reason").isNotNull()).select("url", "position", "reason")


def chart_facts_with_rejects(pages: Pages, start: str | _dt.date, end: str | _dt.date
                             ) -> tuple[DataFrame, DataFrame]:
    """Raw facts of the chart pages dated ``start`` to ``end`` (both included),
    and the rejected chart rows ``(url, position, reason)``."""
    flagged = flagged_chart_rows(pages, start, end)
    return accepted_chart_rows(flagged), rejected_chart_rows(flagged)


def chart_facts_from_pages(pages: Pages, start: str | _dt.date, end: str | _dt.date) -> DataFrame:
    """Raw facts of the chart pages dated ``start`` to ``end``; see :func:`chart_facts_with_rejects`."""
    return chart_facts_with_rejects(pages, start, end)[0]


def flagged_title_pairs(raw_facts: DataFrame, pages: Pages) -> DataFrame:
    """Distinct (id, chart date) pairs of ``raw_facts`` with their title page's
    title and director and a ``reason`` that is NULL for a complete pair.

    The facts are reduced to distinct (id, date) pairs before the join, so a
    title charting in every market meets its page once per date.
    """
    pairs = (raw_facts.select(F.col("id").alias("movie_id"), "crawled_date").distinct()
             .withColumn("page_url", title_page_url("movie_id")))
    details = (extract.title_details_extract(pages, remove_apostrophes=False)
               .select(F.col("url").alias("page_url"), "title", "director", F.lit(True).alias("page_found")))
    joined = pairs.join(details, "page_url", "left")
    reason = (F.when(F.col("page_found").isNull(), "title page not stored")
              .when(F.col("title").isNull(), "no title on page")
              .when(F.col("director").isNull(), "no director link on page"))
    return joined.withColumn("reason", reason)


def accepted_title_pairs(flagged: DataFrame) -> DataFrame:
    """Raw dimension records (apostrophes removed from title, url and director)."""
    return (flagged.where(F.col("reason").isNull())
            .select(strip_apostrophes("title").alias("title"), "movie_id",
                    strip_apostrophes("page_url").alias("url"), strip_apostrophes("director").alias("director"),
                    "crawled_date"))


def rejected_title_pairs(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("reason").isNotNull()).select("movie_id", "crawled_date", "reason")


def movie_dimension_with_rejects(raw_facts: DataFrame, pages: Pages) -> tuple[DataFrame, DataFrame]:
    """Raw dimension records, one per distinct (id, chart date) of ``raw_facts``,
    read from each title's stored page; and the rejected pairs with a reason."""
    flagged = flagged_title_pairs(raw_facts, pages)
    return accepted_title_pairs(flagged), rejected_title_pairs(flagged)


def flagged_missing_movies(facts: DataFrame, movies: DataFrame, pages: Pages) -> DataFrame:
    """Charted titles without a dimension row, dated by their last chart day, with
    their title page's details and a ``reason`` (see :func:`flagged_title_pairs`)."""
    charted = facts.groupBy("id").agg(F.max("crawled_date").alias("crawled_date"))
    missing = charted.join(movies.select(F.col("movie_id").alias("id")), "id", "left_anti")
    return flagged_title_pairs(missing, pages)


def recrawl_queue(facts: DataFrame, pages: Pages, start: str | _dt.date, end: str | _dt.date) -> DataFrame:
    """Pages the crawl needs but never fetched successfully, with the chart rows that wait for them.

    Needed are the chart page of every market and day of ``[start, end]``, every release page that a
    stored chart links to, and every title page that such a release page links to.
    """
    charts = (chart_urls_for_range(facts, start, end)
              .select(F.lit("chart").alias("kind"), F.col("chart_url").alias("url"),
                      F.lit(None).cast("bigint").alias("waiting_rows")))
    releases = cut_lineage(extract.chart_row_extract(pages).where(F.col("href").isNotNull())
                           .select(chart_page_link("href").alias("url"))
                           .groupBy("url").agg(F.count(F.lit(1)).alias("waiting_rows")))
    titles = (extract.release_title_id(pages).where(F.col("id").isNotNull()).join(releases, "url")
              .groupBy("id").agg(F.sum("waiting_rows").alias("waiting_rows"))
              .select(F.lit("title").alias("kind"), title_page_url("id").alias("url"), "waiting_rows"))
    needed = charts.unionByName(releases.withColumn("kind", F.lit("release"))).unionByName(titles)
    fetches = extract.fetches(pages).groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"), F.max(F.col("status") == OK_STATUS).alias("fetched"),
        F.max_by("status", F.struct("fetched_at", "page_id")).alias("last_status"))
    return (needed.join(fetches, "url", "left")
            .where(~F.coalesce("fetched", F.lit(False)))
            .select("kind", "url", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                    "last_status", "waiting_rows"))


def typed_page_facts(raw_facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw facts cast for loading (rank to integer, date to date); rows whose
    rank is not an integer are rejected."""
    typed = raw_facts.select(integer_text("rank").alias("rank"), "revenue",
                             iso_date("crawled_date").alias("crawled_date"), "id", "market",
                             F.col("position"), F.col("rank").alias("rank_text"))
    good = typed.where(F.col("rank").isNotNull()).select(*FACT_COLUMNS)
    bad = typed.where(F.col("rank").isNull()).select("market", "crawled_date", "position",
                                                     F.lit("rank is not an integer").alias("reason"))
    return good, bad


def dimension_title_drift(movies: DataFrame, pages: Pages) -> DataFrame:
    """Movies whose stored title or director differs from their current title
    page (NULL on exactly one side counts as different)."""
    page = extract.title_details_extract(pages).select(F.col("url").alias("page_url"),
                                                       F.col("title").alias("page_title"),
                                                       F.col("director").alias("page_director"))
    stored = movies.select("movie_id", F.col("title").alias("stored_title"),
                           F.col("director").alias("stored_director"),
                           title_page_url("movie_id").alias("page_url"))
    both = stored.join(page, "page_url", "inner")
    differs = (~F.col("stored_title").eqNullSafe(F.col("page_title"))
               | ~F.col("stored_director").eqNullSafe(F.col("page_director")))
    return both.where(differs).select("movie_id", "stored_title", "page_title", "stored_director", "page_director")


def facts_vs_pages_diff(facts: DataFrame, pages: Pages, start: str | _dt.date,
                        end: str | _dt.date) -> DataFrame:
    """Keys where the stored facts and the facts re-extracted from the stored
    chart pages disagree, for chart dates ``start`` to ``end``."""
    page_facts = (accepted_chart_rows(flagged_chart_rows(pages, start, end, read_once=True))
                  .select(iso_date("crawled_date").alias("crawled_date"), "id", "market",
                          integer_text("rank").alias("page_rank"), F.col("revenue").alias("page_revenue"),
                          F.lit(True).alias("in_pages")))
    lo, hi = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    table = (facts.where((F.col("crawled_date") >= lo) & (F.col("crawled_date") <= hi))
             .select("crawled_date", "id", "market", F.col("rank").alias("table_rank"),
                     F.col("revenue").alias("table_revenue"), F.lit(True).alias("in_table")))
    both = table.join(page_facts, ["crawled_date", "id", "market"], "full_outer")
    in_table = F.coalesce("in_table", F.lit(False))
    in_pages = F.coalesce("in_pages", F.lit(False))
    same = (in_table & in_pages & F.col("table_rank").eqNullSafe(F.col("page_rank"))
            & F.col("table_revenue").eqNullSafe(F.col("page_revenue")))
    return (both.where(~same)
            .select("crawled_date", "id", "market", in_table.alias("in_table"), in_pages.alias("in_pages"),
                    "table_rank", "page_rank", "table_revenue", "page_revenue"))
