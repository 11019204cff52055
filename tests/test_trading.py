"""Test the trading analytics against a reference implementation and hand-computed results."""

import math
import random
from itertools import accumulate, product

import pytest

from quotelake.plans.research import trading
from tests.support import (
    assert_same_rows,
    bar,
    forced_slicing_settings,
    collect_rows,
    settings,
    tick,
    write_dataset,
)
from tests.test_by_hand import at, daily_bar, july


def reference_backtest(
    prices: list[tuple], entry_window: int, exit_window: int
) -> tuple:
    opens, closes = zip(*prices)
    trade_pnls, position, entry_price = [], 0, 0.0
    for i in range(entry_window, len(prices) - 1):
        close, fill_price = closes[i], opens[i + 1]
        if position and all(
            position * close < position * prior_close
            for prior_close in closes[i - exit_window : i]
        ):
            trade_pnls.append(position * (fill_price - entry_price))
            position = 0
        if not position:
            channel = closes[i - entry_window : i]
            position, entry_price = (close > max(channel)) - (
                close < min(channel)
            ), fill_price
    if position:
        trade_pnls.append(position * (closes[-1] - entry_price))
    equity = list(accumulate(trade_pnls, initial=0.0))
    gains = [pnl for pnl in trade_pnls if pnl > 0]
    losses = [-pnl for pnl in trade_pnls if pnl < 0]
    max_drawdown = max(
        peak - value for peak, value in zip(accumulate(equity, max), equity)
    )
    return len(trade_pnls), len(gains), sum(gains, 0.0), sum(losses, 0.0), max_drawdown


@pytest.mark.parametrize(
    "changes", [{}, forced_slicing_settings(20)], ids=["small", "sliced"]
)
def test_backtest_matches_reference_implementation(spark, tmp_path, changes):
    rng, prices = random.Random(1), {}
    for symbol, num_bars in [("long", 3500), ("short", 22), ("single", 1)]:
        closes = accumulate(float(rng.randint(-3, 3)) for _ in range(num_bars))
        prices[symbol] = [(close + rng.randint(-1, 1), close) for close in closes]
    bars = [
        bar(at(n), close, open_price=open_price, symbol=symbol)
        for symbol, series in prices.items()
        for n, (open_price, close) in enumerate(series)
    ]
    bars += [
        bar(at(30.5), math.nan, symbol="long"),
        bar(at(40.5), 99, symbol="long", deleted=None),
    ]
    data_dir = write_dataset(tmp_path, stored_bars=bars)
    with settings(spark, changes):
        actual = collect_rows(trading.backtest_breakout_grid(spark, data_dir))
    grid = product(prices, (20, 40, 60), (5, 10, 20))
    expected = [
        (s, "XA", "1h", entry, exit_, *reference_backtest(prices[s], entry, exit_))
        for s, entry, exit_ in grid
    ]
    assert_same_rows(actual, expected)


def test_consolidated_quotes_use_latest_same_day_tick_per_exchange(spark, tmp_path):
    ticks = [
        tick(at(0), 10, exchange="XB"),
        tick(at(1), 10, ask_price_1=9),
        tick(at(2), 0, exchange="XB"),
        tick(at(0, day=2), 0, exchange="XB"),
    ]
    result_df = trading.consolidated_quotes(
        spark, write_dataset(tmp_path, stored_ticks=ticks)
    )
    assert sorted(collect_rows(result_df.drop("symbol"))) == [
        (at(0), 10, 10, "XB", 10, 10, "XB", False),
        (at(1), 10, 20, "XA", 9, 10, "XA", True),
        (at(2), 10, 10, "XA", 9, 10, "XA", True),
        (at(0, day=2), *[None] * 6, False),
    ]


def test_trade_side_uses_quote_rule_with_tick_rule_fallback(spark, tmp_path):
    top_of_book = {"bid_price_1": 9, "ask_price_1": 11}
    trades = [(10, 1, top_of_book), (11, 2, top_of_book), (10, 4, {}), (10, 8, {})]
    ticks = [
        tick(at(n), price, last_volume=size, **quote)
        for n, (price, size, quote) in enumerate(trades)
    ]
    result_df = trading.daily_order_flow(
        spark, write_dataset(tmp_path, stored_ticks=ticks)
    )
    assert_same_rows(
        collect_rows(result_df),
        [("S1", "XA", july(1), 4, 2.0, 12.0, 1.0, 152 / 15, 4000 / 6)],
    )


def test_correlated_peers_require_ten_overlapping_returns_with_nonzero_variance(
    spark, tmp_path
):
    closes = {"A": [1, 2] * 6, "twin": [3, 6] * 6, "mirror": [2, 1] * 6}
    closes |= {"steady": [2**n for n in range(12)], "young": [1, 2] * 5}
    bars = [
        daily_bar(n, c, symbol=s)
        for s, series in closes.items()
        for n, c in enumerate(series, 1)
    ]
    result_df = trading.correlated_peers(
        spark, write_dataset(tmp_path, stored_bars=bars)
    )
    assert sorted(
        collect_rows(result_df, "symbol", "peer_rank", "peer_symbol", "correlation")
    ) == [
        ("A", 1, "twin", 1),
        ("A", 2, "mirror", -1),
        ("mirror", 1, "A", -1),
        ("mirror", 2, "twin", -1),
        ("twin", 1, "A", 1),
        ("twin", 2, "mirror", -1),
    ]
