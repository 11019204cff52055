"""Test that recurrences and iterative algorithms match sequential results on sliced inputs."""

import random
import statistics
from datetime import datetime, timedelta

import pytest

from quotelake import BARS, TICKS
from quotelake.operators.indicators import with_indicators
from quotelake.operators.spikes import detect_price_spikes
from tests.support import (
    assert_same_rows,
    bar,
    forced_slicing_settings,
    make_records_df,
    collect_rows,
    settings,
    tick,
)

START = datetime(2024, 1, 1)


@pytest.mark.parametrize("span", [2, 20])
def test_moving_averages_stay_accurate_across_blocks_after_extreme_price(spark, span):
    rng = random.Random(1)
    closes = [1e120] + [rng.uniform(50, 150) for _ in range(3500)]
    times = [START + timedelta(hours=hour) for hour in range(len(closes))]
    with settings(spark, forced_slicing_settings(100)):
        result_df = with_indicators(
            make_records_df(spark, BARS, map(bar, times, closes)), span
        )

    expected, ema = [], closes[0]
    for count, (time, close) in enumerate(zip(times, closes), 1):
        ema += 2 / (span + 1) * (close - ema)
        sma = statistics.fmean(closes[count - span : count]) if count >= span else None
        expected.append((time, sma, ema))
    assert_same_rows(
        collect_rows(result_df, "datetime", f"mean_{span}", f"ema_{span}"), expected
    )


@pytest.mark.parametrize("slice_rows", [12, 1000])
def test_each_iteration_detects_next_largest_spike(spark, slice_rows):
    spikes = [(-100.0) ** power for power in range(1, 13)]
    prices = [0.1] * 60 + spikes
    ticks = [
        tick(START + timedelta(seconds=second), price)
        for second, price in enumerate(prices)
    ]
    with settings(spark, forced_slicing_settings(slice_rows)):
        spikes_df = detect_price_spikes(make_records_df(spark, TICKS, ticks))
    assert sorted(collect_rows(spikes_df, "round_number", "last_price")) == list(
        enumerate(spikes[::-1], 1)
    )
