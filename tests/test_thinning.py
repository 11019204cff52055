"""Thinning prunes long histories while preserving the rows that queries need."""

from datetime import datetime, timedelta

from quotelake.functions.times import DAY
from quotelake.operators import thinning
from tests.support import make_df, collect_rows

# Three timestamps on every other day of January.
TIMES = [datetime(2024, 1, day, hour) for day in range(1, 32, 2) for hour in (1, 9, 17)]


def make_times_df(spark, time_col: str, **times_by_name: list[datetime]):
    rows = (
        {"name": name, time_col: ts}
        for name, timestamps in times_by_name.items()
        for ts in timestamps
    )
    return make_df(spark, f"name string, {time_col} timestamp_ntz", rows)


def test_time_bucket_keeps_exact_timestamps_only_on_lookup_days(spark):
    history_df = make_times_df(spark, "datetime", a=TIMES, b=TIMES)
    lookups_df = make_times_df(spark, "datetime", a=[datetime(2024, 1, 3, 12)] * 2)
    bucketed_df = thinning.with_time_bucket(history_df, lookups_df, ["name"], DAY)
    actual = collect_rows(bucketed_df, "name", "datetime", "nearby", "place")
    assert len(actual) == 2 * len(TIMES)
    for name, ts, is_nearby, bucket in actual:
        assert is_nearby == (name == "a" and ts.day == 3)
        assert bucket == (ts if is_nearby else ts - timedelta(hours=ts.hour))


def test_pruning_keeps_only_days_within_lookback(spark, as_if_large):
    history_df = make_times_df(spark, "datetime", a=TIMES, b=TIMES)
    starts_df = make_times_df(
        spark, "start", a=[datetime(2024, 1, 11), datetime(2024, 1, 26)]
    )
    for lookback, expected_days in [(3, {9, 11, 25}), (4, {7, 9, 11, 23, 25})]:
        actual = collect_rows(
            thinning.prune_to_lookback_days(history_df, starts_df, ["name"], lookback),
            "name",
            "datetime",
        )
        assert sorted(actual) == [("a", ts) for ts in TIMES if ts.day in expected_days]
