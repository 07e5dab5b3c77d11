"""The report on a small hand-worked example (rows made up for this test)."""

import datetime as dt


from marquee.functions.columns import date_partition_columns
from marquee.plans import report
from marquee.sources.tables import DIMENSION_SCHEMA, FACT_SCHEMA

D = dt.date
FACTS = [
    (1, "1,000", D(2023, 6, 5), "tt01"),   # one day before the window
    (2, "2,000", D(2023, 6, 6), "tt01"),   # exactly anchor - 7: inside
    (3, "3,000", D(2023, 6, 12), "tt01"),
    (1, "4,000", D(2023, 6, 13), "tt01"),  # climbs two places; sets the anchor
    (1, "500", D(2023, 6, 8), "tt02"),
    (4, "250", D(2023, 6, 11), "tt02"),    # falls three places, last seen before the anchor
    (2, "900", D(2023, 6, 13), "tt03"),    # single observation
    (5, "700", D(2023, 6, 5), "tt04"),     # nothing in the window: dropped
    (3, "n/a", D(2023, 6, 13), "tt05"),    # unreadable amount: kept, sums NULL
    (1, "9,999", D(2023, 6, 20), "tt06"),  # no dimension row: must not move the anchor
    (4, "2,147,483,648", D(2023, 6, 13), "tt07"),  # beyond 32 bits
]
MOVIES = [("Amber Road", "tt01", D(2023, 6, 13)), ("Blue, Again", "tt02", D(2023, 6, 11)),
          ("Cold Open", "tt03", D(2023, 6, 13)), ("Dust", "tt04", D(2023, 6, 5)),
          ("Echo Park", "tt05", D(2023, 6, 13)), ("Giant", "tt07", D(2023, 6, 13)),
          ("Never Charted", "tt08", D(2023, 6, 13))]


def _lakes(spark, movies):
    facts = spark.createDataFrame([(r, v, d, i, "M") for r, v, d, i in FACTS], FACT_SCHEMA)
    dims = spark.createDataFrame([(t, i, f"https://titles.example/title/{i}/", "Someone", d) for t, i, d in movies],
                                 DIMENSION_SCHEMA)
    return (facts.withColumns(date_partition_columns("crawled_date")),
            dims.withColumns(date_partition_columns("crawled_date")))


def _rows(df):
    return sorted(tuple(r) for r in df.drop("year", "month", "day").collect())


EXPECTED = [("M", "tt01", "Amber Road", 10000, 9000, 2), ("M", "tt02", "Blue, Again", 750, 750, -3),
            ("M", "tt03", "Cold Open", 900, 900, 0), ("M", "tt05", "Echo Park", None, None, 0),
            ("M", "tt07", "Giant", 2147483648, 2147483648, 0)]


def test_report_golden(spark):
    facts, movies = _lakes(spark, MOVIES)
    out = report.build_report(facts, movies, "2023-07-01")
    assert _rows(out) == EXPECTED
    assert {(r.year, r.month, r.day) for r in out.collect()} == {("2023", "07", "01")}


def test_versioned_dimension(spark):
    facts, movies = _lakes(spark, MOVIES + [("Amber Road", "tt01", D(2023, 6, 12))])
    assert _rows(report.build_report(facts, movies, "2023-07-01")) == EXPECTED
    versioned = _rows(report.build_report(facts, movies, "2023-07-01", dedupe_dimension=False))
    assert [r for r in versioned if r[1] == "tt01"] == [("M", "tt01", "Amber Road", 10000, 18000, 2)] * 2
    assert [r for r in versioned if r[1] != "tt01"] == EXPECTED[1:]


def test_seven_dates_with_a_shorter_lookback(spark):
    facts, movies = _lakes(spark, MOVIES)
    out = {r.id: r.week_revenue for r in report.build_report(facts, movies, "2023-07-01", lookback_days=6).collect()}
    assert out["tt01"] == 7000 and out["tt02"] == 750
