"""Backtest a channel breakout strategy on full histories, over a grid of window lengths.

The strategy looks like a state machine, but no exit window is longer than an entry window, so an
entry signal for one side is also an exit signal for the other. Each side can thus be evaluated on
its own: a trade runs from the first entry signal after an exit signal to the next exit signal. That
is an as-of join, which is sliced like any other, so no series has to be processed by a single task.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from quotelake.functions.values import is_finite, zero_if_null
from quotelake.operators.ordered import (
    RunningAggregate,
    count_before,
    first_after,
    assign_overlapping_blocks,
    max_before,
    sum_before,
    with_running_aggregates,
)
from quotelake.operators.records import union_all
from quotelake.schema import BARS
from quotelake.workspace import checkpoint, materialize_if_large

_SIDES = {"long": 1, "short": -1}
_STRATEGY_KEY = [*BARS.series, "entry_window", "exit_window"]
_WINDOWS_PER_BLOCK = 50


def backtest(
    bars: DataFrame, entry_windows: Sequence[int], exit_windows: Sequence[int]
) -> DataFrame:
    """Return trade and win counts, gross profit and loss, and max drawdown per series and window pair.

    A close above or below all closes in the entry window opens a one-unit position in that direction,
    and an opposite breakout of the exit window closes it. Orders fill at the next open, without costs,
    and open positions are closed at the final close. Bars without a finite open and close are skipped.
    """
    if not 1 <= min(exit_windows) <= max(exit_windows) <= min(entry_windows):
        raise ValueError(
            "exit windows must be positive and no longer than any entry window"
        )
    bars = bars.filter(is_finite("open_price", "close_price"))
    trades = checkpoint(
        _simulate_trades(
            _compute_signals(bars, {*entry_windows, *exit_windows}),
            entry_windows,
            exit_windows,
        )
    )
    running_pnl = with_running_aggregates(
        trades, _STRATEGY_KEY, ["closed"], before=sum_before("result")
    )
    equity_curve = materialize_if_large(
        running_pnl.withColumn("equity", expr("before + result"))
    )
    equity_curve = with_running_aggregates(
        equity_curve, _STRATEGY_KEY, ["closed"], peak=max_before("equity")
    )
    param_grid = array(
        *(
            _window_pair_struct(entry, exit_)
            for entry, exit_ in product(entry_windows, exit_windows)
        )
    )
    all_strategies = bars.select(BARS.series).distinct().select("*", inline(param_grid))
    return (
        union_all([equity_curve, all_strategies])
        .groupBy(_STRATEGY_KEY)
        .agg(
            count("result").alias("trade_count"),
            expr("count_if(result > 0) AS win_count"),
            expr("sum(greatest(result, 0)) AS gross_profit"),
            expr("sum(greatest(-result, 0)) AS gross_loss"),
            expr("greatest(max(greatest(peak, 0) - equity), 0) AS max_drawdown"),
        )
    )


def _compute_signals(bars: DataFrame, windows: set[int]) -> DataFrame:
    """Return bars whose close breaks out of a window (1 up, -1 down), plus each series' last bar."""
    bars = bars.select(*BARS.key, "open_price", "close_price")
    numbered = with_running_aggregates(
        bars,
        BARS.series,
        ["datetime"],
        number=count_before(),
        fill=first_after("open_price"),
    )
    close = col("close_price")
    max_window = max(windows)

    def detect_breakout(window: int) -> Column:
        block_window = Window.partitionBy(*BARS.series, "block").orderBy("number")
        high, low = (
            agg_fn(close).over(block_window.rowsBetween(-window, -1))
            for agg_fn in (F.max, F.min)
        )
        side = when(close > high, 1).when(close < low, -1)
        return zero_if_null(when(col("number") >= window, side)).alias(
            f"breaks_{window}"
        )

    signals = assign_overlapping_blocks(
        numbered, "number", max_window * _WINDOWS_PER_BLOCK, overlap=max_window
    ).select(
        *BARS.series,
        "number",
        "borrowed",
        isnull("fill").alias("is_last"),
        coalesce("fill", close).alias("price"),
        *map(detect_breakout, windows),
    )
    return materialize_if_large(
        signals.filter(f"NOT borrowed AND (is_last OR breaks_{min(windows)} != 0)")
    )


def _simulate_trades(
    signals: DataFrame, entry_windows: Sequence[int], exit_windows: Sequence[int]
) -> DataFrame:
    """Return each trade's profit or loss (``result``) and exit bar number (``closed``)."""

    def find_next_exit(window: int, side: int) -> RunningAggregate:
        is_exit = expr(f"is_last OR breaks_{window} = {-side}")
        return first_after(when(is_exit, struct("number", "price")))

    next_exits = {
        f"{name}_{n}": find_next_exit(n, side)
        for n in exit_windows
        for name, side in _SIDES.items()
    }

    def build_candidate_trade(entry_window: int, exit_window: int) -> Column:
        side, long_exit, short_exit = map(
            col,
            (f"breaks_{entry_window}", f"long_{exit_window}", f"short_{exit_window}"),
        )
        trade_exit = when(side == 1, long_exit).when(side == -1, short_exit)
        return (
            _window_pair_struct(entry_window, exit_window)
            .withField("side", side)
            .withField("closing", trade_exit)
        )

    return (
        with_running_aggregates(signals, BARS.series, ["number"], **next_exits)
        .select(
            "*",
            inline(
                array(
                    *(
                        build_candidate_trade(*pair)
                        for pair in product(entry_windows, exit_windows)
                    )
                )
            ),
        )
        .filter("closing IS NOT NULL")
        .groupBy(*_STRATEGY_KEY, col("closing.number").alias("closed"))
        .agg(expr("min_by(side * (closing.price - price), number) AS result"))
    )


def _window_pair_struct(entry_window: int, exit_window: int) -> Column:
    return struct(
        lit(entry_window).alias("entry_window"), lit(exit_window).alias("exit_window")
    )
