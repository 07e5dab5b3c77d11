"""Report table writes and the CSV lake round trip, against DuckDB."""

import datetime as dt

import pytest

from marquee.plans import jobs
from marquee.sources import jdbc
from tests.oracle import assert_matches_sql, sql_for


def test_csv_roundtrip_on_odd_rows(spark, odd_dir):
    assert_matches_sql(jobs.lake_csv_roundtrip(spark, odd_dir), odd_dir, sql_for("lake_csv_roundtrip"))


def test_report_on_smallest_tables(spark, small_dir):
    assert_matches_sql(jobs.movie_revenue_report(spark, small_dir), small_dir, sql_for("movie_revenue_report"))


def test_jdbc_range_options_cover_the_whole_range():
    opts = jdbc.range_read_options("crawled_date", dt.date(2023, 6, 10), dt.date(2023, 6, 3), 4)
    assert opts == {"partitionColumn": "crawled_date", "lowerBound": "2023-06-03",
                    "upperBound": "2023-06-11", "numPartitions": "4"}
    with pytest.raises(ValueError):
        jdbc.range_read_options("d", dt.date(2023, 1, 1), dt.date(2023, 1, 2), 0)


def test_jdbc_table_names_are_checked():
    assert jdbc.checked_table_name("public.movies") == "public.movies"
    for bad in ["movies; DROP TABLE x", "(SELECT 1)", "a.b.c", ""]:
        with pytest.raises(ValueError):
            jdbc.checked_table_name(bad)
    assert jdbc.publish_snapshot_statements("films.movies")[1:] == [
        "ALTER TABLE IF EXISTS films.movies RENAME TO movies__previous", "ALTER TABLE films.movies__snapshot RENAME TO movies"]


def test_jdbc_bounds_are_asked_for_new_dates_only():
    assert jdbc.bounds_query("films.movies", "crawled_date", dt.date(2023, 6, 3)) == (
        "SELECT MIN(crawled_date) AS first_date, MAX(crawled_date) AS last_date FROM films.movies "
        "WHERE crawled_date > DATE '2023-06-03'")
    with pytest.raises(ValueError):
        jdbc.bounds_query("movies", "d) FROM x --")


def test_jdbc_reads_new_rows_in_ranges_of_their_dates(monkeypatch):
    """No database: the reader is replaced by one that notes its options."""
    seen = []

    class Reader:
        def __init__(self):
            self.given = {}

        def format(self, _):
            return self

        def option(self, key, value):
            self.given[key] = value
            return self

        def options(self, **given):
            self.given |= given
            return self

        def load(self):
            seen.append(self.given)
            return self

        def first(self):
            return dt.date(2023, 6, 4), dt.date(2023, 6, 10)

        def where(self, condition):
            seen.append(str(condition))
            return self

    class Session:
        read = property(lambda self: Reader())

    monkeypatch.setattr(jdbc.F, "col", lambda name: dt.date(2023, 6, 4))
    monkeypatch.setattr(jdbc.F, "lit", lambda value: value)
    jdbc.read_after(Session(), "jdbc:x", "movies", "crawled_date", dt.date(2023, 6, 3), {"user": "reader"}, num_partitions=4)
    assert seen[0]["user"] == seen[1]["user"] == "reader" and "query" in seen[0]
    assert {key: seen[1][key] for key in ("dbtable", "lowerBound", "upperBound", "numPartitions")} == {
        "dbtable": "movies", "lowerBound": "2023-06-04", "upperBound": "2023-06-11", "numPartitions": "4"}
    assert seen[2] == "True"
