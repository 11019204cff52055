"""Test that estimates stay within their error bounds on a feed large enough to fill the sketches."""

from bisect import bisect_left, bisect_right

import pytest

from quotelake.plans.quality import feeds
from tests.support import connect_duckdb, collect_rows, write_dataset

FROM_KEYED_TICKS_SQL = "FROM tick_feed WHERE symbol IS NOT NULL AND exchange IS NOT NULL AND datetime IS NOT NULL"


@pytest.fixture(scope="module")
def data(tmp_path_factory, odd_data) -> str:
    """Extend the ``odd_data`` tick feed with a day of a few hot series and many sparse ones."""
    data_dir = write_dataset(tmp_path_factory.mktemp("large_feed"))
    connect_duckdb(odd_data).sql("""
        FROM tick_feed
        UNION ALL BY NAME
        SELECT 10000 + n AS seq, 0 AS batch_id, 'X:A' AS exchange,
            'S:' || CASE WHEN n % 3 = 0 THEN n % 99 WHEN n % 211 = 0 THEN -1 ELSE n END AS symbol,
            TIMESTAMP '2024-06-03' + to_milliseconds(n) AS datetime,
            datetime + to_microseconds(n * n % 99991 - 500) AS local_time
        FROM range(300000) AS numbers(n)
        """).write_parquet(f"{data_dir}/tick_feed.parquet")
    return data_dir


def test_distinct_counts_are_within_five_percent(spark, data):
    exact = connect_duckdb(data).sql(
        "SELECT datetime::DATE, count(*), count(DISTINCT (symbol, exchange)), "
        f"count(DISTINCT (symbol, exchange, datetime)) {FROM_KEYED_TICKS_SQL} GROUP BY 1 ORDER BY 1"
    )
    estimated = sorted(collect_rows(feeds.approx_feed_keys(spark, data).drop("kind")))
    for estimate, expected in zip(estimated, exact.fetchall(), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_quantiles_are_within_rank_error_bound(spark, data):
    exact = connect_duckdb(data).sql("""
        SELECT exchange, datetime::DATE, list_sort(list(epoch_us(local_time) - epoch_us(datetime)))
        FROM (SELECT DISTINCT seq, exchange, datetime, local_time FROM tick_feed)
        WHERE COLUMNS(*) IS NOT NULL
        GROUP BY 1, 2 ORDER BY 1, 2
        """)
    estimated = sorted(collect_rows(feeds.approx_latency_quantiles(spark, data)))
    for row, (exchange, day, latencies) in zip(
        estimated, exact.fetchall(), strict=True
    ):
        count = len(latencies)
        tolerance = 0.002 * len(latencies) + 1
        assert (*row[:3], row[-1]) == (exchange, day, count, latencies[-1])
        for quantile, value in zip((0.5, 0.95, 0.99), row[3:6]):
            min_rank = bisect_left(latencies, value) + 1
            max_rank = bisect_right(latencies, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_busiest_series_include_all_heavy_hitters_and_no_sparse_series(spark, data):
    exact = connect_duckdb(data).sql(
        "SELECT datetime::DATE AS day, symbol, exchange, count(*), "
        f"sum(count(*)) OVER (PARTITION BY day) {FROM_KEYED_TICKS_SQL} GROUP BY 1, 2, 3"
    )
    estimated = {
        row[:3]: row[3:]
        for row in collect_rows(feeds.approx_busiest_series(spark, data))
    }
    for *key, row_count, daily_total in exact.fetchall():
        if counts := estimated.pop(tuple(key), None):
            assert row_count >= 0.005 * daily_total
            assert counts == (
                pytest.approx(row_count, abs=0.005 * daily_total),
                daily_total,
            )
        else:
            assert row_count < 0.01 * daily_total
    assert not estimated
