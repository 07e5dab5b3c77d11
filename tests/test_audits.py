"""Audits checked against DuckDB, and the approximate summaries against exact counts."""

import pytest

from marquee.operators import audits
from marquee.plans import jobs
from marquee.sources.tables import Tables
from tests.oracle import assert_matches_sql, duck_rows, sql_for

AUDIT_QUERIES = [
    "high_water_mark", "fact_lake_reconciliation", "dimension_version_history",
    "payload_retry_changes", "refetch_changes", "page_fetch_latest", "late_payload_audit",
]


@pytest.mark.parametrize("name", AUDIT_QUERIES)
def test_audit_matches_sql(spark, mid_dir, name):
    assert_matches_sql(getattr(jobs, name)(spark, mid_dir), mid_dir, sql_for(name))


@pytest.mark.parametrize("name", AUDIT_QUERIES)
def test_audit_on_odd_rows(spark, odd_dir, name):
    assert_matches_sql(getattr(jobs, name)(spark, odd_dir), odd_dir, sql_for(name))


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_late_fact_rows_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    t = Tables(spark, path)
    assert_matches_sql(audits.late_fact_recovery(t.movie_revenue, t.revenue_lake), path,
                       sql_for("late_fact_recovery"))


AMOUNT = ("CASE WHEN regexp_full_match(replace(revenue, ',', ''), '[0-9]+') "
          "THEN TRY_CAST(replace(revenue, ',', '') AS BIGINT) END")


def test_approx_distinct_titles_within_five_percent(spark, mid_dir):
    got = {r.market: r.titles for r in jobs.approx_distinct_titles_per_market(spark, mid_dir).collect()}
    _, exact = duck_rows(mid_dir, "SELECT market, count(DISTINCT id) FROM movie_revenue GROUP BY market")
    assert set(got) == {m for m, _ in exact}
    for market, n in exact:
        assert abs(got[market] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, mid_dir):
    got = {r.market: r for r in jobs.approx_revenue_quantiles(spark, mid_dir).collect()}
    _, rows = duck_rows(mid_dir, f"SELECT market, list({AMOUNT} ORDER BY {AMOUNT}) FROM movie_revenue "
                                 f"WHERE {AMOUNT} IS NOT NULL GROUP BY market")
    assert set(got) == {m for m, _ in rows}
    for market, values in rows:
        n = len(values)
        r = got[market]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_frequent_titles_thresholds(spark, mid_dir):
    got = {r.id: r.est_share for r in jobs.approx_frequent_titles(spark, mid_dir).collect()}
    _, rows = duck_rows(mid_dir, "SELECT id, count(*) / (SELECT count(*) FROM movie_revenue) FROM movie_revenue GROUP BY id")
    for tid, share in rows:
        if share >= 0.01:
            assert abs(got[tid] - share) <= 0.001
        if share < 0.009:
            assert tid not in got


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_revenue_text_issues_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(jobs.revenue_text_issues(spark, path), path, sql_for("revenue_text_issues"))
