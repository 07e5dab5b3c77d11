"""A fact load on a few hand-over payloads (made up for this test)."""

import datetime as dt

from marquee.operators.facts import latest_dimension_rows
from marquee.plans import loads
from marquee.sources.tables import DIMENSION_SCHEMA, FACT_SCHEMA

DAY = dt.date(2023, 6, 11)


def _record(rank, revenue, title):
    return f"{{'rank': '{rank}', 'revenue': '{revenue}', 'crawled_date': '{DAY}', 'id': '{title}', 'market': 'M'}}"


def _payloads(spark, *rows):
    schema = ("payload_id long, dag_id string, task_id string, market string, logical_date date, try_number int, "
              "pushed_at timestamp_ntz, payload string")
    pushed = dt.datetime(2023, 6, 12)
    return spark.createDataFrame([(n, dag, "crawl_fact_data", "M", DAY, attempt, pushed, f"[{', '.join(records)}]")
                                  for n, (dag, attempt, records) in enumerate(rows)], schema)


def test_last_try_counts_and_stored_facts_stay(spark, tmp_path):
    stored = (9, "1", DAY, "tt01", "M")
    spark.createDataFrame([stored], FACT_SCHEMA).write.parquet(f"{tmp_path}/facts")
    batch = _payloads(spark,
                      ("daily", 1, [_record(1, "4,000", "tt02")]),
                      ("daily", 2, [_record(1, "5,000", "tt02"), _record(2, "10", "tt01"), _record("x", "7", "tt03")]),
                      ("replay", 1, [_record(3, "6,000", "tt02"), _record(4, "", "tt04")]))
    added = [(1, "5,000", DAY, "tt02", "M"), (4, "", DAY, "tt04", "M")]
    for expected in (added, []):
        rows = loads.load_fact_payloads(spark, batch, f"{tmp_path}/facts", f"{tmp_path}/quarantine")
        assert sorted(tuple(r) for r in rows.collect()) == expected
    table = spark.read.parquet(f"{tmp_path}/facts").select(*FACT_SCHEMA.names).collect()
    assert sorted(tuple(r) for r in table) == sorted([stored, *added])
    assert {(r.payload_id, r.pos) for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()} == {(1, 3)}


def test_a_dated_version_is_later_than_an_undated_one(spark):
    versions = spark.createDataFrame([("Undated", "tt01", "u", None, None), ("Dated", "tt01", "u", None, DAY),
                                      ("Only", "tt02", "u", None, None)], DIMENSION_SCHEMA)
    assert {r.movie_id: r.title for r in latest_dimension_rows(versions).collect()} == {"tt01": "Dated", "tt02": "Only"}
