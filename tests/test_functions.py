"""Column functions on awkward values (made up for this test)."""

import datetime as dt

from pyspark.sql import functions as F

from marquee.functions import columns as C


def _one(spark, expr, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_amount(spark):
    values = ["4,000", "", "$1,234", "12.5", "2,147,483,648", "99999999999999999999", None, "١٢٣", " 5", "0", ",,7"]
    assert _one(spark, C.parse_amount, values) == [4000, None, None, None, 2147483648, None, None, None, None, 0, 7]


def test_strip_currency_symbol(spark):
    assert _one(spark, C.strip_currency_symbol, ["R$5", "€192,093", "-", "", None]) == ["$5", "192,093", "", "", None]


def test_url_parts(spark):
    urls = ["https://titles.example/title/tt1/?x", "https://titles.example/title", None]
    assert _one(spark, lambda c: C.url_path_segment(c, 4), urls) == ["tt1", None, None]
    assert _one(spark, lambda c: C.resolve_link(F.lit("https://charts.example/date/x/"), c), ["/release/rl1/"]) == \
        ["https://charts.example/release/rl1/"]
    chart = "https://charts.example/date/2023-06-13/?area=BR-000001"
    assert _one(spark, C.chart_page_date, [chart]) == ["2023-06-13"]
    assert _one(spark, C.chart_page_market, [chart]) == ["BR-000001"]


def test_strict_dates_and_integers(spark):
    assert _one(spark, C.iso_date, ["2023-06-13", "2023-02-30", "2023-6-1", "13/06/2023", None]) == \
        [dt.date(2023, 6, 13), None, None, None, None]
    assert _one(spark, C.integer_text, ["12", "+3", "-1", "1.0", "", "99999999999", None]) == \
        [12, 3, -1, None, None, None, None]


def test_date_parts_and_weeks(spark):
    day = [dt.date(2023, 6, 4)]
    df = spark.createDataFrame([(d,) for d in day], "d date")
    row = df.select(*[c.alias(n) for n, c in C.date_partition_columns("d").items()], C.week_start("d").alias("w")).first()
    assert (row.year, row.month, row.day, row.w) == (2023, 6, 4, dt.date(2023, 5, 29))
    parts = spark.range(1).select(*[c.alias(n) for n, c in C.run_date_parts("2023-06-04").items()]).first()
    assert (parts.year, parts.month, parts.day) == ("2023", "06", "04")


def test_strip_apostrophes(spark):
    assert _one(spark, C.strip_apostrophes, ["Pat O'Hara", "Say \"Hi\" ’", None]) == ["Pat OHara", "Say \"Hi\" ’", None]


def test_amounts_dates_and_ranks_end_with_the_text(spark):
    from marquee.functions.columns import integer_text, iso_date, parse_amount

    row = spark.createDataFrame([("4,000\n", "2023-06-01\n", "1\n")], "a string, d string, r string").select(
        parse_amount("a"), iso_date("d"), integer_text("r")).first()
    assert tuple(row) == (None, None, None)
