"""Backfill properties on the sf0.01 tables (inputs read-only, outputs in a temp folder)."""

import os
import tempfile

from pyspark.sql import functions as F

from marquee.operators.loads import dimension_upsert
from marquee.plans import backfill
from marquee.sources.tables import DIMENSION_SCHEMA, FACT_SCHEMA, Tables


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_range_equals_day_by_day_and_reruns_change_nothing(spark, mid_dir):
    t = Tables(spark, mid_dir)
    work = tempfile.mkdtemp(prefix="backfill-")
    range_facts, day_facts = os.path.join(work, "range_facts"), os.path.join(work, "day_facts")
    t.movie_revenue.write.parquet(range_facts)
    t.movie_revenue.write.parquet(day_facts)

    _, range_movies = backfill.backfill_from_pages(spark, t.web_pages, range_facts, t.movies,
                                                   os.path.join(work, "range_movies"), "2023-06-11", "2023-06-13")
    movies = t.movies
    for i, day in enumerate(["2023-06-11", "2023-06-12", "2023-06-13"]):
        _, movies = backfill.backfill_from_pages(spark, t.web_pages, day_facts, movies,
                                                 os.path.join(work, f"day_movies_{i}"), day, day)
    assert _rows(spark.read.schema(FACT_SCHEMA).parquet(range_facts)) == \
        _rows(spark.read.schema(FACT_SCHEMA).parquet(day_facts))
    assert _rows(range_movies) == _rows(movies)

    again, movies_again = backfill.backfill_from_pages(spark, t.web_pages, day_facts, movies,
                                                       os.path.join(work, "rerun_movies"), "2023-06-13", "2023-06-13")
    assert again.count() == 0
    assert _rows(movies_again) == _rows(movies)


def test_repeating_an_upsert_changes_nothing(spark):
    movies = spark.createDataFrame([("Old", "tt01", "u1", None, "2023-06-10")],
                                   "title string, movie_id string, url string, director string, crawled_date string") \
        .withColumn("crawled_date", F.to_date("crawled_date"))
    batch = spark.createDataFrame([("New", "tt01", "u1", "D", "2023-06-12"), ("A", "tt02", "u2", "E", "2023-06-10"),
                                   ("B", "tt02", "u3", "F", "2023-06-11")],
                                  "title string, movie_id string, url string, director string, crawled_date string") \
        .withColumn("crawled_date", F.to_date("crawled_date"))
    once = dimension_upsert(movies, batch)
    twice = dimension_upsert(spark.createDataFrame(once.collect(), DIMENSION_SCHEMA), batch)
    assert _rows(once) == _rows(twice)
    assert [tuple(map(str, r)) for r in sorted(once.collect(), key=_key)] == [
        ("A", "tt02", "u2", "E", "2023-06-11"), ("Old", "tt01", "u1", "None", "2023-06-12")]


UPSERT_CASES = [
    # (stored rows, incoming rows, expected rows) as (title, movie_id, date)
    ([("Old", "tt01", "2023-06-10")], [("New", "tt01", "2023-06-12")], [("Old", "tt01", "2023-06-12")]),
    ([("Old", "tt01", "2023-06-12")], [("New", "tt01", "2023-06-10")], [("Old", "tt01", "2023-06-10")]),
    ([(None, "tt01", "2023-06-10")], [("New", "tt01", "2023-06-12")], [(None, "tt01", "2023-06-12")]),
    ([], [("A", "tt02", "2023-06-10"), ("B", "tt02", "2023-06-11")], [("A", "tt02", "2023-06-11")]),
]


def test_upsert_cases(spark):
    schema = "title string, movie_id string, url string, director string, crawled_date string"

    def frame(rows):
        return spark.createDataFrame([(t, m, "u", "d", d) for t, m, d in rows], schema) \
            .withColumn("crawled_date", F.to_date("crawled_date"))

    for stored, incoming, expected in UPSERT_CASES:
        got = [(r.title, r.movie_id, str(r.crawled_date)) for r in dimension_upsert(frame(stored), frame(incoming)).collect()]
        assert got == expected, (stored, incoming)
