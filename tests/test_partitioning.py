"""Results do not depend on how the data is partitioned."""

import pytest

from marquee.plans import jobs

QUERIES = ["movie_revenue_report_versioned", "latest_rank_change", "chart_entries_exits", "chart_run_streaks",
           "fact_lake_reconciliation", "daily_revenue_share", "dimension_batch_upsert"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((x is None, str(x)) for x in row))


@pytest.mark.parametrize("name", QUERIES)
def test_same_rows_with_one_or_many_partitions(spark, mid_dir, name):
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    try:
        spark.conf.set(key, "1")
        one = _rows(getattr(jobs, name)(spark, mid_dir))
        spark.conf.set(key, "17")
        many = _rows(getattr(jobs, name)(spark, mid_dir))
    finally:
        spark.conf.set(key, previous)
    assert one == many
