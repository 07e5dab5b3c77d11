"""Reports of past run dates, compared with the report's SQL over the lakes as they stood then."""

import datetime as dt
import os
import re
import uuid
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

import marquee
from marquee.operators.facts import distinct_facts
from marquee.plans import jobs, report
from marquee.plans.daily import report_late_facts
from marquee.plans.ingest import read_lake, write_partitions
from marquee.plans.report import publish_history, read_report_partition, report_changes
from marquee.sources.tables import FACT_LAKE_SCHEMA, Tables

VALUES = ["market", "id", "title", "total_revenue", "week_revenue", "rank_change"]


def report_as_of(folder: str, date: str) -> list[tuple]:
    sql = next(Path(marquee.__file__).parent.rglob("movie_revenue_report.sql")).read_text().strip().rstrip(";")
    con = duckdb.connect()
    for table in ("revenue_lake", "movies_lake"):
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}') WHERE crawled_date <= DATE '{date}'")
    return con.execute(f"SELECT {', '.join(VALUES)} FROM ({sql})").fetchall()


def test_each_week_is_reported_as_the_lakes_stood(spark, small_dir):
    stored = jobs.report_history_backfill(spark, small_dir, "2023-05-13", "2023-06-03").collect()
    dates = [dt.date(2023, 5, 13) + dt.timedelta(weeks=n) for n in range(4)]
    expected = [(*row, f"{d:%Y}", f"{d:%m}", f"{d:%d}") for d in dates for row in report_as_of(small_dir, str(d))]
    assert expected and sorted(map(repr, map(tuple, stored))) == sorted(map(repr, expected))


def test_changes_between_stored_reports(spark, small_dir):
    earlier = {row[:2]: row[2:] for row in report_as_of(small_dir, "2023-05-27")}
    later = {row[:2]: row[2:] for row in report_as_of(small_dir, "2023-06-03")}
    found = {(row["market"], row["id"]): row for row in jobs.report_history_diff(spark, small_dir).collect()}
    assert found.keys() == earlier.keys() | later.keys()
    for key, row in found.items():
        old, new = earlier.get(key), later.get(key)
        assert (row["in_earlier"], row["in_later"]) == (old is not None, new is not None)
        assert row["title"] == (new or old)[0]
        for at, name in enumerate(("total", "week", "rank_change"), 1):
            before, after = old and old[at], new and new[at]
            assert (row[f"{name}_earlier"], row[f"{name}_later"]) == (before, after)
            assert row[f"{name}_moved"] == (None if before is None or after is None else after - before)


def test_a_title_listed_once_has_no_moves(spark):
    schema = "market string, id string, title string, total_revenue long, week_revenue long, rank_change int"
    earlier = spark.createDataFrame([("A", "1", "Old", 5, 2, 0), ("A", "2", "Gone", 7, None, 1)], schema)
    later = spark.createDataFrame([("A", "1", None, 9, 4, -2)], schema)
    rows = {row["id"]: tuple(row)[2:] for row in report_changes(earlier, later).collect()}
    assert rows == {"1": (None, True, True, 5, 9, 4, 2, 4, 2, 0, -2, -2),
                    "2": ("Gone", True, False, 7, None, None, None, None, None, 1, None, None)}


def test_late_facts_restate_only_the_reports_they_change(spark, small_dir, tmp_path):
    tables = Tables(spark, small_dir)
    dates = [dt.date(2023, 5, 13) + dt.timedelta(weeks=n) for n in range(4)]
    late_day = dt.date(2023, 5, 22)
    lake = tables.revenue_lake.where((F.col("crawled_date") != F.lit(late_day)) & (F.col("id") != "tt09000001"))
    write_partitions(lake, f"{tmp_path}/lake")
    late = tables.revenue_lake.where((F.col("crawled_date") == F.lit(late_day)) & (F.col("id") != "tt09000001"))
    source = late.select("rank", "revenue", "crawled_date", "id", "market").distinct()
    stored = read_lake(spark, f"{tmp_path}/lake", FACT_LAKE_SCHEMA)
    place = {"database": f"late_{uuid.uuid4().hex}", "database_location": f"{tmp_path}/reports.db"}
    name = publish_history(spark, stored, tables.movies_lake, dates, **place)
    before = {tuple(row)[6:] + tuple(row)[:2]: tuple(row)[3:6] for row in spark.table(name).collect()}
    files = {date: set(read_report_partition(spark, name, date).inputFiles()) for date in dates}

    def restate():
        return report_late_facts(spark, source, f"{tmp_path}/lake", tables.movies_lake, dates, place["database"],
                                 database_location=place["database_location"]).collect()

    changes = restate()
    after = {tuple(row)[6:] + tuple(row)[:2]: tuple(row)[3:6] for row in spark.table(name).collect()}
    assert changes and {tuple(row)[:5] for row in changes} == {key for key in before.keys() | after.keys()
                                                              if before.get(key) != after.get(key)}
    for row in changes:
        old, new = before.get(tuple(row)[:5]), after.get(tuple(row)[:5])
        assert row.change == ("added" if old is None else "removed" if new is None else "changed")
        assert tuple(row)[6:] == tuple(x for pair in zip(old or (None,) * 3, new or (None,) * 3) for x in pair)
    assert all(files[date] == set(read_report_partition(spark, name, date).inputFiles()) for date in dates if date < late_day)
    assert restate() == []


def test_a_longer_lake_gives_more_tasks_not_larger_ones(spark, small_dir, monkeypatch):
    monkeypatch.setattr(report, "HISTORY_TASK_FACTS", 50)
    t, date = Tables(spark, small_dir), dt.date(2023, 6, 3)
    plan = report.build_history(t.revenue_lake, t.movies_lake, [date])._jdf.queryExecution()
    facts = t.revenue_lake.where(F.col("crawled_date") <= F.lit(date)).count()
    dealt = re.findall(r"RepartitionByExpression \[market#\d+, id#\d+\], (\d+)", plan.optimizedPlan().toString())
    assert [int(tasks) for tasks in dealt] == [-(-facts // 50)]
    assert len(re.findall(r"\bSort \[market#", plan.executedPlan().toString())) == 1


def test_copies_are_dropped_after_facts_are_dealt_out(spark):
    """Scan tasks combine nothing, so their memory does not grow with the facts they read."""
    rows = [(n % 5 or None, f"{n},000", dt.date(2023, 3, 1 + n % 9), f"tt{n % 7}", "US" if n % 3 else None) for n in range(60)]
    facts = spark.createDataFrame(rows + rows[::2] + rows[:1] * 40, "rank int, revenue string, crawled_date date, id string, market string")
    dealt = distinct_facts(facts, 7)
    assert sorted(map(repr, map(tuple, dealt.collect()))) == sorted(map(repr, rows))
    plan = dealt._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate") == 2 and plan.rindex("HashAggregate") < plan.rindex("Exchange hashpartitioning(rank")
