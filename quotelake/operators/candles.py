"""Aggregate ticks into OHLC bars and resample bars to longer intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, min_by, trunc

from quotelake.functions.times import HOUR, MINUTE, floor_time, from_wall_clock
from quotelake.functions.values import (
    finite_or_null,
    is_finite,
    is_quoted,
    zero_if_null,
    quantity_or_null,
)
from quotelake.operators.ordered import last_before, with_running_aggregates
from quotelake.operators.records import filter_by_interval
from quotelake.operators.sessions import with_local_day, with_trading_day
from quotelake.schema import BAR_PRICE_COLUMNS, INSTRUMENT_COLUMNS

_CUMULATIVE_COLUMNS = ("volume", "turnover")


def ohlc_aggs(
    open_col: str, high_col: str, low_col: str, close_col: str
) -> list[Column]:
    """Return OHLC aggregate expressions over the given columns. Timestamps must be unique."""
    return [
        min_by(open_col, "datetime").alias("open_price"),
        F.max(high_col).alias("high_price"),
        F.min(low_col).alias("low_price"),
        max_by(close_col, "datetime").alias("close_price"),
    ]


def tick_ohlc_aggs() -> list[Column]:
    """Return OHLC aggregate expressions over the ``last_price`` of ticks."""
    return ohlc_aggs(*["last_price"] * 4)


def bars_from_ticks(
    ticks: DataFrame, interval: str = "1m", step: int = MINUTE
) -> DataFrame:
    """Build one bar per instrument and ``step``-microsecond bucket that contains a priced tick.

    Tick volume and turnover are cumulative, so each tick contributes its delta from the last valid
    total, however old. A decrease, such as the reset at the start of a trading day, counts as zero.
    """
    priced_ticks = ticks.filter(is_quoted("last_price")).withColumns(
        {name: quantity_or_null(name) for name in _CUMULATIVE_COLUMNS}
    )
    previous_totals = {
        f"previous_{name}": last_before(name) for name in _CUMULATIVE_COLUMNS
    }
    deltas = with_running_aggregates(
        priced_ticks, INSTRUMENT_COLUMNS, ["datetime"], **previous_totals
    ).withColumns(
        {
            name: expr(f"greatest({name} - previous_{name}, 0)")
            for name in _CUMULATIVE_COLUMNS
        }
    )
    return _aggregate_bars(
        deltas, interval, floor_time("datetime", step), tick_ohlc_aggs()
    )


def resample(
    bars: DataFrame, source_interval: str = "1m", interval: str = "1h", step: int = HOUR
) -> DataFrame:
    """Resample ``source_interval`` bars with finite OHLC prices to bars of ``step`` microseconds."""
    start = floor_time("datetime", step)
    return _aggregate_bars(
        _filter_valid_bars(bars, source_interval),
        interval,
        start,
        ohlc_aggs(*BAR_PRICE_COLUMNS),
    )


def resample_to_trading_days(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Aggregate minute bars by their session's trading day, dropping bars outside any session."""
    return (
        with_trading_day(_filter_valid_bars(bars, "1m"), sessions)
        .groupBy(*INSTRUMENT_COLUMNS, "trading_day")
        .agg(
            *_activity_aggs(),
            *ohlc_aggs(*BAR_PRICE_COLUMNS),
            count("*").alias("minute_bars"),
        )
    )


def resample_to_weeks(bars: DataFrame, exchange_codes: DataFrame) -> DataFrame:
    """Resample daily bars to weekly bars, timestamped Monday 00:00 in the exchange's time zone."""
    monday = trunc("local_day", "week").cast("timestamp_ntz")
    start = from_wall_clock(monday, col("time_zone"))
    daily_bars = with_local_day(_filter_valid_bars(bars, "d"), exchange_codes)
    return _aggregate_bars(daily_bars, "w", start, ohlc_aggs(*BAR_PRICE_COLUMNS))


def _filter_valid_bars(bars: DataFrame, interval: str) -> DataFrame:
    return filter_by_interval(bars, interval).filter(is_finite(*BAR_PRICE_COLUMNS))


def _activity_aggs() -> list[Column]:
    sums = [
        zero_if_null(F.sum(finite_or_null(name))).alias(name)
        for name in _CUMULATIVE_COLUMNS
    ]
    return [*sums, max_by("open_interest", "datetime").alias("open_interest")]


def _aggregate_bars(
    df: DataFrame, interval: str, start: Column, price_aggs: list[Column]
) -> DataFrame:
    interval_col = lit(interval).alias("bar_interval")
    bars = df.groupBy(*INSTRUMENT_COLUMNS, interval_col, start.alias("start")).agg(
        *_activity_aggs(), *price_aggs
    )
    return bars.withColumnRenamed("start", "datetime")
