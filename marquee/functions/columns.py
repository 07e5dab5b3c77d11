"""Scalar column expressions.  All of them compile to native Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_ColumnOrName = Column | str

# Page url prefixes of the two sites the charts and titles are stored from.
CHART_DATE_PREFIX = "https://charts.example/date/"
CHART_RELEASE_PREFIX = "https://charts.example/release/"
TITLE_PAGE_PREFIX = "https://titles.example/title/"


def _col(c: _ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(revenue: _ColumnOrName) -> Column:
    """Gross text such as ``'1,234'`` as a 64-bit integer.

    All commas are removed; what remains must be one or more ASCII digits,
    otherwise (empty text, a leftover currency sign, a decimal point, letters,
    NULL) the amount is NULL.  Values beyond 32 bits are kept whole.
    """
    digits = F.regexp_replace(_col(revenue), ",", "")
    return F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("bigint"))


def strip_currency_symbol(money_text: _ColumnOrName) -> Column:
    """Drop the first character of a money cell, whatever it is (``'R$5'`` -> ``'$5'``)."""
    return F.substring(_col(money_text), 2, 2147483647)


def strip_apostrophes(text: _ColumnOrName) -> Column:
    """Delete ASCII apostrophes; every other character stays."""
    return F.translate(_col(text), "'", "")


def origin_of(url: _ColumnOrName) -> Column:
    """Scheme and host of a url: ``https://charts.example/x`` -> ``https://charts.example``."""
    return F.regexp_extract(_col(url), r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)


def resolve_link(page_url: _ColumnOrName, href: _ColumnOrName) -> Column:
    """Root-relative link made absolute against the site of the page it was found on."""
    return F.concat(origin_of(page_url), _col(href))


def chart_page_link(href: _ColumnOrName) -> Column:
    """:func:`resolve_link` for links of chart pages, which are all on one site."""
    return F.concat(F.lit("/".join(CHART_DATE_PREFIX.split("/")[:3])), _col(href))


def url_path_segment(url: _ColumnOrName, index: int = 4) -> Column:
    """Element ``index`` (from 0) of the url split on ``/``; NULL when too short."""
    return F.get(F.split(_col(url), "/"), index)


def chart_page_url(crawled_date: _ColumnOrName, market: _ColumnOrName) -> Column:
    """Url of the stored daily chart page of one market and date."""
    return F.concat(F.lit(CHART_DATE_PREFIX), F.date_format(_col(crawled_date), "yyyy-MM-dd"),
                    F.lit("/?area="), _col(market))


def title_page_url(movie_id: _ColumnOrName) -> Column:
    """Url of the stored title page of one movie id."""
    return F.concat(F.lit(TITLE_PAGE_PREFIX), _col(movie_id), F.lit("/"))


def chart_page_date(url: _ColumnOrName) -> Column:
    """ISO date text of a chart page url (``.../date/2023-06-13/?area=X``), else empty."""
    return F.regexp_extract(_col(url), r"^https://charts\.example/date/([^/]*)/", 1)


def chart_page_market(url: _ColumnOrName) -> Column:
    """Market of a chart page url (the ``area`` query parameter), else empty."""
    return F.regexp_extract(_col(url), r"[?&]area=([^&#]*)", 1)


def date_partition_columns(date: _ColumnOrName) -> dict[str, Column]:
    """Integer ``year``, ``month`` and ``day`` of a date (June gives 6)."""
    d = _col(date)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}


def run_date_parts(execution_date: str | _dt.date) -> dict[str, Column]:
    """Zero-padded text ``year``, ``month``, ``day`` of a run date, as literals."""
    d = _dt.date.fromisoformat(str(execution_date))
    return {"year": F.lit(f"{d.year:04d}"), "month": F.lit(f"{d.month:02d}"),
            "day": F.lit(f"{d.day:02d}")}


def week_start(date: _ColumnOrName) -> Column:
    """Monday of the Monday-to-Sunday week holding ``date``."""
    return F.date_trunc("week", _col(date)).cast("date")


def iso_date(text: _ColumnOrName) -> Column:
    """Strict ``yyyy-MM-dd`` text as a date; anything else gives NULL."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))


def integer_text(text: _ColumnOrName) -> Column:
    """Text holding an optionally signed ASCII integer as INT; anything else gives NULL."""
    t = _col(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int"))
