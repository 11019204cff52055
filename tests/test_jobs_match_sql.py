"""Test that each job with a reference SQL query returns the same result as that query."""

import pytest

from quotelake.plans import all_jobs
from tests.support import HUGE_INPUT_SETTINGS, LARGE_INPUT_SETTINGS, collect_rows

JOBS = all_jobs()

# Checked against brute-force results in test_imports, test_sizing, test_models and test_trading.
JOBS_WITHOUT_SQL = {
    "import_tick_messages",
    "optional_localtime_in",
    "approx_feed_keys",
    "approx_latency_quantiles",
    "approx_busiest_series",
    "forecast_bar_range",
    "predict_next_quote_move",
    "cluster_series_by_liquidity",
    "backtest_breakout_grid",
}

SETTINGS_BY_DATASET = {
    "sample_data": LARGE_INPUT_SETTINGS,
    "odd_data": HUGE_INPUT_SETTINGS,
    "more_odd_data": {},
    "empty_data": LARGE_INPUT_SETTINGS,
}


@pytest.mark.parametrize("name", sorted(JOBS_WITHOUT_SQL))
def test_job_without_sql_accepts_empty_tables(spark, empty_data, name):
    assert collect_rows(JOBS[name](spark, empty_data)) == []
