"""Test that correlation estimates prune most of the peer search without changing its results."""

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from quotelake.operators import peers
from tests.support import bar, forced_slicing_settings, make_df, collect_rows, settings


def top_peers_in_tile(returns: dict[str, dict[int, float]]) -> list[tuple]:
    """Run the peer search on one tile built from returns keyed by symbol and time."""
    tile_key = {"exchange": "XA", "part": 0, "other": 0}
    tile = pa.Table.from_pylist(
        [
            tile_key
            | {"symbol": symbol, "times": list(series), "gains": list(series.values())}
            for symbol, series in returns.items()
        ]
    )
    top_peers = peers._find_top_peers_in_tile(tile, 5, 10).drop_columns("exchange")
    return [tuple(row.values()) for row in top_peers.to_pylist()]


def brute_force_top_peers(returns: dict[str, dict[int, float]]) -> list[tuple]:
    top_peers = []
    for symbol, series in returns.items():
        candidates = []
        for peer, peer_series in returns.items():
            x, y = (
                [side[t] for t in series if t in peer_series]
                for side in (series, peer_series)
            )
            if peer != symbol and len(x) >= 10 and min(x) < max(x) and min(y) < max(y):
                candidates.append(
                    (symbol, peer, len(x), np.corrcoef(x, y)[0, 1].round(8))
                )
        top_peers += sorted(candidates, key=lambda row: (-row[3], row[1]))[:5]
    return top_peers


def make_daily_bars(symbol: str | None, closes, **overrides) -> list[dict]:
    days = (datetime(2024, 1, 1) + timedelta(n) for n in range(len(closes)))
    return [
        bar(*args, symbol=symbol, bar_interval="d", **overrides)
        for args in zip(days, closes)
    ]


def test_exact_correlation_count_is_linear_in_symbol_count(monkeypatch):
    returns = np.random.default_rng(1).normal(0, 0.02, (300, 30))
    pair_counts, pearson = [], peers._pearson
    monkeypatch.setattr(
        peers, "_pearson", lambda *a: pair_counts.append(len(a[2])) or pearson(*a)
    )
    top_peers = top_peers_in_tile(
        {f"S{n}": dict(enumerate(row)) for n, row in enumerate(returns)}
    )
    assert len(top_peers) == 5 * 300 and sum(pair_counts) < 6 * 300


def test_ranking_matches_brute_force_for_ties_outliers_and_near_constant_returns(
    monkeypatch,
):
    monkeypatch.setattr(peers, "_BLOCK_SYMBOLS", 7)
    monkeypatch.setattr(peers, "_BLOCK_TIMES", 16)
    rng = np.random.default_rng(2)

    def make_returns(mean: float = 0, stddev: float = 0.02) -> dict[int, float]:
        times = sorted(rng.choice(40, rng.integers(8, 41), replace=False).tolist())
        return {time: rng.normal(mean, stddev) for time in times}

    base = dict(enumerate(rng.normal(0, 0.02, 40)))
    returns = {f"plain{n}": make_returns() for n in range(30)}
    returns |= {f"interest{n}": make_returns(0.01, 1e-10) for n in range(8)}
    returns |= {f"spike{n}": make_returns() | {40 + n % 2: 1e9} for n in range(4)}
    returns |= {
        f"twin{9 - n}": {t: (n + 1) * ret for t, ret in base.items()} for n in range(9)
    }
    returns |= {
        "stale": dict.fromkeys(base, 0.0),
        "steady": dict.fromkeys(base, 0.1) | {50: 1.0},
    }
    returns |= {"off the grid": {time + 100: ret for time, ret in base.items()}}
    assert top_peers_in_tile(returns) == brute_force_top_peers(returns)


def test_shuffles_one_row_per_symbol_per_tile(spark, monkeypatch):
    closes = np.random.default_rng(3).uniform(1, 2, (12, 21))
    bars_df = make_df(
        spark,
        "stored_bars",
        (b for n, c in enumerate(closes) for b in make_daily_bars(f"S{n}", c)),
    )
    expected = sorted(collect_rows(peers.find_most_correlated_peers(bars_df)))
    input_row_counts = []
    original_apply = GroupedData.applyInArrow

    def count_and_apply(tiles: GroupedData, *args):
        input_row_counts.append(tiles._df.count())
        return original_apply(tiles, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", count_and_apply)
    with settings(spark, forced_slicing_settings(2)):
        assert (
            sorted(collect_rows(peers.find_most_correlated_peers(bars_df))) == expected
        )
    assert len(expected) == 12 * 5 and input_row_counts == [12 * 3]


def test_handles_duplicate_bars_and_null_keys(spark):
    closes = [1, 2] * 6
    bars = [
        *make_daily_bars("A", closes),
        *2 * make_daily_bars("twice", closes),
        *make_daily_bars(None, closes),
    ]
    bars += [
        *make_daily_bars("A", closes, exchange=None),
        *make_daily_bars("B", closes, exchange=None),
    ]
    for symbol in "AB":
        bars += make_daily_bars(symbol, closes, exchange="XB")
        bars += make_daily_bars(symbol, [2, 2], exchange="XB", datetime=None)
    peers_df = peers.find_most_correlated_peers(make_df(spark, "stored_bars", bars))
    assert sorted(
        collect_rows(peers_df, "exchange", "symbol", "peer_symbol", "shared_returns")
    ) == [
        ("XA", "A", "twice", 22),
        ("XB", "A", "B", 13),
        ("XB", "B", "A", 13),
    ]
