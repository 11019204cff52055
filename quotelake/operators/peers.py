"""The instruments of an exchange whose daily returns move most alike.

A self-join would make a row for every two symbols and every day. Here the symbols of an exchange
are dealt into parts, a task compares two parts in memory, and only each symbol's best leave it.
Matrix products estimate all correlations, and only those that may be among the best are worked out.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    least,
    row_number,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quotelake.functions.values import is_positive
from quotelake.operators.joins import lookup
from quotelake.operators.ordered import count_before, last_before, with_running
from quotelake.operators.records import of_interval
from quotelake.schema import INSTRUMENT
from quotelake.sizes import slice_rows
from quotelake.workspace import reusable

# The task code travels with the job, so executors do not need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FOUND = pa.schema(
    [
        *((name, pa.string()) for name in ("symbol", "exchange", "peer_symbol")),
        ("shared_returns", pa.int64()),
        ("correlation", pa.float64()),
    ]
)
_FOUND_TYPE = from_arrow_schema(_FOUND)
# Ten slices of rows take more room than so many of returns, which are two numbers each.
_SLICES_PER_PART = 40
# These bound the matrices of a task, however many symbols and times it holds.
_BLOCK_SYMBOLS = 256
_BLOCK_TIMES = 1024
_MOST_ESTIMATES = 1 << 21
# If a smaller share of a sum of squares is variance, rounding spoils the estimate.
_LEAST_VARIANCE = 1e-4


class _Series(NamedTuple):
    """The returns of one symbol, oldest first."""

    symbol: str
    times: np.ndarray
    gains: np.ndarray


def closest_peers(bars: DataFrame, count: int = 5, least_shared: int = 10) -> DataFrame:
    """For each instrument, the ``count`` others of its exchange with the highest correlation.

    Two are compared over the days on which both have a return, if there are ``least_shared`` and
    neither is constant on them. Correlations are rounded to 8 decimals; the lower symbol wins ties.
    """
    closes = of_interval(bars, "d").where(is_positive("close_price"))
    closes = closes.select(*INSTRUMENT, "datetime", "close_price")
    running = {"previous": last_before("close_price"), "number": count_before()}
    closes = with_running(closes, INSTRUMENT, ["datetime"], **running)
    series = reusable(
        closes.withColumn("gain", expr("close_price / previous - 1"))
        .where("gain IS NOT NULL AND symbol IS NOT NULL")
        .groupBy(INSTRUMENT)
        .agg(
            sort_array(collect_list(struct("number", "datetime", "gain"))).alias(
                "returns"
            )
        )
        .selectExpr(*INSTRUMENT, "returns.datetime AS times", "returns.gain AS gains")
    )
    parts = ceil(
        F.sum(size("gains")) / (_SLICES_PER_PART * slice_rows(bars.sparkSession))
    )
    parts = least(parts, F.count("*")).alias("parts")
    found = (
        lookup(series, series.groupBy("exchange").agg(parts), ["exchange"])
        .withColumn("part", expr("pmod(xxhash64(symbol), parts)"))
        .withColumn("other", expr("explode(sequence(0, parts - 1))"))
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
        .groupBy("exchange", "low", "high")
        .applyInArrow(
            lambda tile: _best_in_tile(tile, count, least_shared), _FOUND_TYPE
        )
    )
    ranking = Window.partitionBy(INSTRUMENT).orderBy(desc("correlation"), "peer_symbol")
    rank = row_number().over(ranking).alias("peer_rank")
    return found.select(*INSTRUMENT, rank, *found.columns[2:]).where(
        col("peer_rank") <= count
    )


def _best_in_tile(tile: pa.Table, count: int, least_shared: int) -> pa.Table:
    sides: dict[tuple[int, int], list[_Series]] = {}
    columns = (tile[name] for name in ("part", "other", "symbol", "times", "gains"))
    for part, other, symbol, *returns in zip(*columns):
        times, gains = (each.values.to_numpy(zero_copy_only=False) for each in returns)
        series = _Series(symbol.as_py(), times.view(np.int64), gains)
        sides.setdefault((part.as_py(), other.as_py()), []).append(series)
    exchange, found = tile["exchange"][0].as_py(), []
    for (part, other), side in sides.items():
        others = sorted(sides.get((other, part), []), key=lambda series: series.symbol)
        for own, peers in _contenders(side, others, count, least_shared):
            owner, day, gains = _returns_at(peers, own.times)
            _, starts, days = np.unique(owner, return_index=True, return_counts=True)
            correlation = _pearson(own.gains[day], gains, starts, days).round(8)
            valid = np.flatnonzero(~np.isnan(correlation))
            for at in valid[np.argsort(-correlation[valid], kind="stable")[:count]]:
                found.append(
                    (own.symbol, exchange, peers[at].symbol, days[at], correlation[at])
                )
    return pa.Table.from_pylist([dict(zip(_FOUND.names, row)) for row in found], _FOUND)


def _contenders(
    side: Sequence[_Series], others: Sequence[_Series], count: int, least_shared: int
) -> Iterator[tuple[_Series, list[_Series]]]:
    """Each series that may have peers, with all ``others`` that may be among its first ``count``.

    One is left out only if so many beat it by more than the error of the estimates and of rounding.
    """
    if not others:
        return
    position = {series.symbol: at for at, series in enumerate(others)}
    for block in batched(side, min(_BLOCK_SYMBOLS, _MOST_ESTIMATES // len(others) + 1)):
        pieces = [
            _estimates(block, some, least_shared)
            for some in batched(others, _BLOCK_SYMBOLS)
        ]
        for own, *rows in zip(block, *pieces):
            estimates = np.concatenate(rows)
            if own.symbol in position:
                estimates[position[own.symbol]] = -np.inf
            known = estimates[np.isfinite(estimates)]
            to_beat = (
                np.partition(known, -count)[-count] if len(known) > count > 0 else -1
            )
            error = 8 * len(own.times) * np.finfo(float).eps / _LEAST_VARIANCE
            beaten = estimates < to_beat - 2 * (error + 1e-8)
            if peers := [others[at] for at in np.flatnonzero(~beaten)]:
                yield own, peers


def _estimates(
    own: Sequence[_Series], others: Sequence[_Series], least_shared: int
) -> np.ndarray:
    """The correlations of ``own`` with ``others``: -inf where there is none, NaN where in doubt."""
    calendars = {series.symbol: series.times for series in (*own, *others)}
    times, holders = np.unique(
        np.concatenate(list(calendars.values())), return_counts=True
    )
    times = times[holders > 1]
    n, x, y, xx, yy, xy = np.zeros((6, len(own), len(others)))
    with np.errstate(all="ignore"):
        for start in range(0, len(times), _BLOCK_TIMES):
            some = times[start : start + _BLOCK_TIMES]
            # Where a bar is stored twice, the last own return of that time meets all of the peer's.
            row, day, gains = _returns_at(own, some)
            held, gain = np.zeros((2, len(own), len(some)))
            held[row, day], gain[row, day] = 1, gains
            column, day, gains = _returns_at(others, some)
            cell, shape = day * len(others) + column, (len(some), len(others))
            peer_held, peer_gain, peer_square = (
                np.bincount(cell, gains**power, np.prod(shape)).reshape(shape)
                for power in range(3)
            )
            n += held @ peer_held
            x += gain @ peer_held
            y += held @ peer_gain
            xx += gain**2 @ peer_held
            yy += held @ peer_square
            xy += gain @ peer_gain
        x_spread = xx - x * (x / n)
        y_spread = yy - y * (y / n)
        estimates = (xy - x * (y / n)) / np.sqrt(x_spread * y_spread)
        varied = (x_spread > _LEAST_VARIANCE * xx) & (y_spread > _LEAST_VARIANCE * yy)
        estimates[~(varied & np.isfinite(xx * yy))] = np.nan
    estimates[(n < max(least_shared, 1)) | (xx == 0) | (yy == 0)] = -np.inf
    return estimates


def _returns_at(series: Sequence[_Series], times: np.ndarray) -> tuple[np.ndarray, ...]:
    """The returns at some sorted ``times``: the index of the series, that of the time, the gain."""
    owner = np.repeat(np.arange(len(series)), [len(each.times) for each in series])
    theirs = np.concatenate([each.times for each in series])
    day = np.searchsorted(times, theirs, side="right") - 1
    shared = times[day] == theirs
    return (
        owner[shared],
        day[shared],
        np.concatenate([each.gains for each in series])[shared],
    )


def _pearson(
    x: np.ndarray, y: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """The correlation within each stretch, or NaN where either side is constant."""

    def deviations(values: np.ndarray) -> np.ndarray:
        # Taken from the first value first, so that those of a constant stretch are exactly 0.
        values = values - np.repeat(values[starts], lengths)
        return values - np.repeat(np.add.reduceat(values, starts) / lengths, lengths)

    x, y = deviations(x), deviations(y)
    xy, xx, yy = (np.add.reduceat(product, starts) for product in (x * y, x * x, y * y))
    return np.divide(
        xy, np.sqrt(xx * yy), out=np.full(len(xy), np.nan), where=xx * yy > 0
    )
