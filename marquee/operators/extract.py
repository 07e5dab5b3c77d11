"""Extraction from stored web pages.

Page bodies are parsed where they are read: each scan task hands Arrow batches
of ``(page_id, url, html)`` to :mod:`marquee.functions.html` through
``mapInArrow`` and gets back a few small text columns.  The body never crosses
a shuffle.  Pages stored in few large files can be repartitioned by the caller first.  Choosing the fetch to use for each url (latest with status 200,
ties: largest page_id) runs on the narrow columns only and is applied to the
extracted rows by ``page_id``.

Every extraction also takes :class:`PageExtracts`, rows that were extracted when their
pages arrived (:mod:`marquee.plans.page_store`), and then parses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.html import chart_rows, release_title_link, title_details
from marquee.functions.shipping import ship_with_tasks
from marquee.functions.columns import (CHART_DATE_PREFIX, CHART_RELEASE_PREFIX, TITLE_PAGE_PREFIX,
                                       strip_apostrophes, url_path_segment)
from marquee.operators.audits import OK_STATUS, latest_ok_fetch

CHART_ROW_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("rank", T.StringType()),
    T.StructField("revenue_cell", T.StringType()),
    T.StructField("href", T.StringType()),
])
RELEASE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("link", T.StringType()),
])
TITLE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("director", T.StringType()),
])


@dataclass(frozen=True)
class PageExtracts:
    """What was extracted from stored pages: ``fetches`` has the narrow columns of every page (page_id,
    url, fetched_at, status), the others the rows of every successful chart, release and title page."""

    fetches: DataFrame
    charts: DataFrame
    releases: DataFrame
    titles: DataFrame

    def where(self, condition: Column) -> PageExtracts:
        """Only pages that meet a condition on their url."""
        return PageExtracts(*(rows.where(condition) for rows in (self.fetches, self.charts, self.releases, self.titles)))


Pages = DataFrame | PageExtracts


def fetches(pages: Pages) -> DataFrame:
    return pages.fetches if isinstance(pages, PageExtracts) else pages


def ok_pages(pages: DataFrame, url_prefix: str) -> DataFrame:
    """Successful fetches of urls under ``url_prefix`` (both filters reach the scan)."""
    ship_with_tasks()
    return (pages.where((F.col("status") == OK_STATUS) & F.col("url").startswith(url_prefix))
            .select("page_id", "url", "html"))


def latest_only(extracted: DataFrame, pages: Pages, url_prefix: str) -> DataFrame:
    """Keep the rows extracted from each url's chosen fetch."""
    chosen = latest_ok_fetch(fetches(pages).where(F.col("url").startswith(url_prefix))).select("page_id")
    return extracted.join(chosen, "page_id", "left_semi")


def _chart_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [chart_rows(body.as_py()) for body in batch.column(2)]
        page = pa.array(np.repeat(np.arange(len(found)), np.array([len(rows) for rows in found], np.int64)))
        columns = list(zip(*chain.from_iterable(found))) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(page), batch.column(1).take(page), pa.array(columns[0], pa.int32()),
             *[pa.array(column, pa.string()) for column in columns[1:]]], CHART_ROW_SCHEMA.names)


def _release_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = [release_title_link(body.as_py()) for body in batch.column(2)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(links, pa.string())], RELEASE_SCHEMA.names)


def _title_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        details = [title_details(body.as_py()) for body in batch.column(2)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], *[pa.array([d[i] for d in details], pa.string()) for i in (0, 1)]],
                                         TITLE_SCHEMA.names)


def _parsed(pages: Pages, kind: str, url_prefix: str, parse, schema: T.StructType) -> DataFrame:
    """The rows of all successful pages under ``url_prefix``: kept ones, or parsed now."""
    if isinstance(pages, PageExtracts):
        return getattr(pages, kind).where(F.col("url").startswith(url_prefix))
    return ok_pages(pages, url_prefix).mapInArrow(parse, schema)


def page_extracts(pages: DataFrame) -> PageExtracts:
    """The rows of all successful pages, to be parsed when they are read."""
    return PageExtracts(pages.select("page_id", "url", "fetched_at", "status"),
                        _parsed(pages, "charts", CHART_DATE_PREFIX, _chart_batches, CHART_ROW_SCHEMA),
                        _parsed(pages, "releases", CHART_RELEASE_PREFIX, _release_batches, RELEASE_SCHEMA),
                        _parsed(pages, "titles", TITLE_PAGE_PREFIX, _title_batches, TITLE_SCHEMA))


def chart_row_extract(pages: Pages, url_prefix: str = CHART_DATE_PREFIX) -> DataFrame:
    """Rank text, first money cell text and release link of every row of every
    chart page (its chosen fetch); a missing element gives NULL."""
    rows = _parsed(pages, "charts", url_prefix, _chart_batches, CHART_ROW_SCHEMA)
    return latest_only(rows, pages, url_prefix).select("url", "position", "rank", "revenue_cell", "href")


def release_title_id(pages: Pages, url_prefix: str = CHART_RELEASE_PREFIX) -> DataFrame:
    """The title link of every release page (its chosen fetch) and the title id
    in it: element 4 of the link split on ``/``."""
    links = _parsed(pages, "releases", url_prefix, _release_batches, RELEASE_SCHEMA)
    return (latest_only(links, pages, url_prefix)
            .select("url", "link", url_path_segment("link", 4).alias("id")))


def title_details_extract(pages: Pages, url_prefix: str = TITLE_PAGE_PREFIX,
                          remove_apostrophes: bool = True) -> DataFrame:
    """Title and director of every title page (its chosen fetch), with ASCII
    apostrophes removed by default."""
    details = _parsed(pages, "titles", url_prefix, _title_batches, TITLE_SCHEMA)
    details = latest_only(details, pages, url_prefix)
    if remove_apostrophes:
        details = details.withColumns({"title": strip_apostrophes("title"),
                                       "director": strip_apostrophes("director")})
    return details.select("url", "title", "director")
