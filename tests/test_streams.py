"""Streaming jobs on small made-up fact files fed out of date order, with a
stop and restart on the same checkpoint in between."""

import datetime as dt
import os
import tempfile

from pyspark.sql import types as T

from marquee.sources.tables import FACT_SCHEMA
from marquee.streaming import streams
from marquee.streaming.sinks import keyed_batches, latest_per_key, reduced_batches, run_to_completion

D = dt.date
FILES = [
    [(2, "2,000", D(2023, 6, 13), "tt01", "M"), (1, "9", D(2023, 6, 13), "tt02", "M")],
    [(5, "1,000", D(2023, 6, 5), "tt01", "M"), (3, "x", D(2023, 6, 12), "tt02", "M")],
    [(4, "500", D(2023, 6, 12), "tt01", "M"), (None, "7", D(2023, 6, 1), "tt02", "M")],
]


def _feed(spark, inbox, i):
    spark.createDataFrame(FILES[i], FACT_SCHEMA).coalesce(1).write.parquet(os.path.join(inbox, f"f{i}"))


def _source(spark, inbox):
    return spark.readStream.schema(FACT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{inbox}/*/*.parquet")


def test_rank_change_and_weekly_gross_follow_dates_not_arrival(spark):
    work = tempfile.mkdtemp(prefix="streams-")
    inbox = os.path.join(work, "inbox")
    _feed(spark, inbox, 0)
    run_to_completion(streams.rank_change_stream(_source(spark, inbox), f"{work}/rank", f"{work}/ck_rank"))
    run_to_completion(streams.weekly_revenue_stream(_source(spark, inbox), f"{work}/weekly", f"{work}/ck_weekly"))
    _feed(spark, inbox, 1)
    _feed(spark, inbox, 2)
    run_to_completion(streams.rank_change_stream(_source(spark, inbox), f"{work}/rank", f"{work}/ck_rank"))
    run_to_completion(streams.weekly_revenue_stream(_source(spark, inbox), f"{work}/weekly", f"{work}/ck_weekly"))

    changes = {(r.market, r.id): (r.last_date, r.rank_change) for r in streams.rank_changes(spark, f"{work}/rank").collect()}
    assert changes == {("M", "tt01"): (D(2023, 6, 13), 2), ("M", "tt02"): (D(2023, 6, 13), 2)}
    weekly = {(r.id, r.week_start): (r.week_gross, r.days)
              for r in streams.weekly_revenue(spark, f"{work}/weekly").collect()}
    assert weekly == {("tt01", D(2023, 6, 12)): (2500, 2), ("tt01", D(2023, 6, 5)): (1000, 1),
                      ("tt02", D(2023, 6, 12)): (9, 2), ("tt02", D(2023, 5, 29)): (7, 1)}


def test_payload_rejects_and_late_payloads_are_quarantined(spark):
    from marquee.sources.tables import CRAWL_PAYLOADS_SCHEMA

    work = tempfile.mkdtemp(prefix="payload-streams-")
    inbox = os.path.join(work, "inbox")
    pushed = dt.datetime(2023, 6, 12, 1, 0)
    # Made-up hand-overs: one cut off part way, one with a record lacking its
    # movie id, one pushed five days after its day.
    rows = [
        (1, "d", "crawl_dim_data", "M", D(2023, 6, 11), 1, pushed, "[{'title': 'A', 'movie_id': 'tt1'"),
        (2, "d", "crawl_dim_data", "M", D(2023, 6, 11), 1, pushed,
         "[{'title': 'B', 'movie_id': 'tt2', 'crawled_date': '2023-06-11'}, {'title': 'C', 'crawled_date': '2023-06-11'}]"),
        (3, "d", "crawl_dim_data", "N", D(2023, 6, 5), 1, pushed, "[]"),
    ]
    spark.createDataFrame(rows, CRAWL_PAYLOADS_SCHEMA).coalesce(1).write.parquet(os.path.join(inbox, "f0"))
    src = spark.readStream.schema(CRAWL_PAYLOADS_SCHEMA).parquet(f"{inbox}/*/*.parquet")
    run_to_completion(streams.rejected_payload_stream(src, "crawl_dim_data", ["title", "movie_id", "url", "director",
                                                                              "crawled_date"],
                                                      f"{work}/rejects", f"{work}/ck_rejects"))
    run_to_completion(streams.late_payload_stream(src, f"{work}/late", f"{work}/ck_late"))
    rejects = sorted((r.payload_id, r.pos, r.reason) for r in spark.read.parquet(f"{work}/rejects").collect())
    assert rejects == [(1, None, "undecodable payload"), (2, 2, "missing movie_id")]
    assert [r.payload_id for r in spark.read.parquet(f"{work}/late").collect()] == [3]


def test_fact_payloads_count_whatever_order_they_arrive_in(spark):
    """Made-up hand-overs: equal push times, a revised retry that arrives before the first
    try, and a key that two groups share."""
    from marquee.plans.loads import plan_fact_load
    from marquee.sources.tables import CRAWL_PAYLOADS_SCHEMA

    def facts(*records):
        return "[" + ", ".join(f"{{'rank': '{rank}', 'revenue': '{revenue}', 'crawled_date': '2023-06-11', 'id': '{title}', "
                               f"'market': '{market}'}}" for rank, revenue, title, market in records) + "]"

    day, noon, later = D(2023, 6, 11), dt.datetime(2023, 6, 12, 12), dt.datetime(2023, 6, 12, 13)
    pushed = [[(1, "d", "crawl_fact_data", "A", day, 2, later, facts((1, "900", "tt1", "A")))],
              [(2, "d", "crawl_fact_data", "A", day, 1, noon, facts((1, "800", "tt1", "A"))),
               (3, "d", "crawl_fact_data", "B", day, 1, noon, facts((3, "5", "tt2", "C")))],
              [(4, "d", "crawl_fact_data", "C", day, 1, noon, facts((2, "6", "tt2", "C")))]]
    work = tempfile.mkdtemp(prefix="fact-payloads-")
    stored = spark.createDataFrame([], FACT_SCHEMA)
    stored.write.parquet(f"{work}/facts")
    for i, rows in enumerate(pushed):
        spark.createDataFrame(rows, CRAWL_PAYLOADS_SCHEMA).coalesce(1).write.parquet(f"{work}/inbox/f{i}")
        source = spark.readStream.schema(CRAWL_PAYLOADS_SCHEMA).parquet(f"{work}/inbox/*/*.parquet")
        run_to_completion(streams.fact_payload_stream(source, f"{work}/facts", f"{work}/loaded", f"{work}/checkpoint"))
        got = {tuple(r) for r in streams.loaded_facts(spark, f"{work}/loaded").collect()}
        batch, _ = plan_fact_load(stored, spark.read.parquet(f"{work}/inbox/*"))
        assert got == {tuple(r) for r in batch.collect()}
    assert got == {(1, "900", day, "tt1", "A"), (2, "6", day, "tt2", "C")}


def test_facts_are_in_the_table_after_each_batch(spark, tmp_path):
    """Made-up hand-overs: a second try replaces the first, a stored key is skipped, a day may end up adding nothing."""
    from marquee.sources.tables import CRAWL_PAYLOADS_SCHEMA

    def push(number, market, day, attempt, *records):
        listed = [{"rank": str(rank), "revenue": gross, "crawled_date": f"2023-06-{day}", "id": title, "market": market}
                  for rank, gross, title in records]
        row = (number, "d", "crawl_fact_data", market, D(2023, 6, day), attempt, dt.datetime(2023, 6, day + 1, number), str(listed))
        spark.createDataFrame([row], CRAWL_PAYLOADS_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/inbox/{number}")

    def run():
        source = spark.readStream.schema(CRAWL_PAYLOADS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/inbox/*/*.parquet")
        run_to_completion(streams.fact_payload_stream(source, f"{tmp_path}/facts", f"{tmp_path}/work", f"{tmp_path}/checkpoint"))
        name = streams.publish_fact_table(spark, "streamed_facts", f"{tmp_path}/facts", f"{tmp_path}/work")
        found = sorted((r.crawled_date.day, r.market, r.id, r.rank, r.revenue) for r in spark.table(name).collect())
        spark.sql("DROP VIEW streamed_facts")
        return found

    spark.createDataFrame([(1, "9", D(2023, 6, 11), "tt1", "A")], FACT_SCHEMA).write.parquet(f"{tmp_path}/facts")
    push(1, "A", 11, 1, (1, "8", "tt1"), (2, "7", "tt2"))
    push(2, "B", 11, 1, (1, "5", "tt1"))
    stored = (11, "A", "tt1", 1, "9")
    assert run() == [stored, (11, "A", "tt2", 2, "7"), (11, "B", "tt1", 1, "5")]
    push(3, "B", 11, 2)
    push(4, "A", 12, 1, (3, "4", "tt3"), (2, "3", "tt3"))
    push(5, "A", 11, 2, (2, "6", "tt2"))
    assert run() == [stored, (11, "A", "tt2", 2, "6"), (12, "A", "tt3", 2, "3")]


def test_merged_batches_are_not_read_again(spark, tmp_path):
    path, schema = str(tmp_path), T.StructType.fromDDL("id string, n int")
    write = keyed_batches(path, schema, ["id"], merge_every=2)
    for batch_id, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", 4), ("c", None)], [("a", 5)]]):
        write(spark.createDataFrame(rows, schema), batch_id)
    write(spark.createDataFrame([("a", 5)], schema), 4)  # replayed after a failure
    state = latest_per_key(spark, path, schema, ["id"])
    assert sorted(map(tuple, state.collect())) == [("a", 5), ("b", 4), ("c", None)]
    read = {part for file in state.inputFiles() for part in file.split("/") if part.startswith(("batch_id=", "_merged"))}
    assert "_merged" in read
    assert state.where("id = 'b'").count() == 1 and spark.read.parquet(f"{path}/_snapshots").count() == 2


def test_rank_changes_outlast_merged_batches(spark, tmp_path):
    """Made-up ranks of one title: days come out of order, repeat, and are merged between batches."""
    path = str(tmp_path)
    write = reduced_batches(streams.latest_two_days, path, streams.LATEST_DAYS_SCHEMA, merge_every=2)
    batches = [[(9, 3), (4, 8), (2, 1)], [(7, 6)], [(7, 5), (9, None)], [(8, None), (1, 2)], [(10, 1)]]
    changes = []
    for batch_id, days in enumerate(batches):
        rows = [(rank, "1", D(2023, 6, day), "tt01", "M") for day, rank in days]
        write(spark.createDataFrame(rows, FACT_SCHEMA), batch_id)
        changes += [(r.last_date.day, r.rank_change) for r in streams.rank_changes(spark, path).collect()]
        assert spark.read.parquet(f"{path}/batch_id={batch_id}").count() <= 2
    assert changes == [(9, 5), (9, 3), (9, 2), (9, 0), (10, 2)]
    assert spark.read.parquet(f"{path}/_snapshots").count() == 2
