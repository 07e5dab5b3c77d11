"""Chart analytics over the fact table, checked against DuckDB."""

import pytest

from marquee.plans import jobs
from tests.oracle import assert_matches_sql, sql_for

CHART_QUERIES = [
    "revenue_amount_parse", "chart_rank_validation", "market_daily_totals", "title_run_summary",
    "chart_entries_exits", "weekly_top_titles", "week_over_week_change", "daily_revenue_share",
    "gross_milestone_dates", "director_market_totals", "chart_run_streaks", "title_market_spread",
    "orphan_facts", "chart_urls_for_range", "title_first_charts",
]


@pytest.mark.parametrize("name", CHART_QUERIES)
def test_chart_query_matches_sql(spark, mid_dir, name):
    assert_matches_sql(getattr(jobs, name)(spark, mid_dir), mid_dir, sql_for(name))


@pytest.mark.parametrize("name", CHART_QUERIES)
def test_chart_query_on_odd_rows(spark, odd_dir, name):
    assert_matches_sql(getattr(jobs, name)(spark, odd_dir), odd_dir, sql_for(name))
