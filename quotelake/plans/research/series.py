"""Jobs that derive time series for backtests from stored bars and ticks."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.times import DEFAULT_ZONE
from quotelake.operators import candles, futures, indicators, quotes, sessions
from quotelake.plans.outputs import open_store, resolve_output_folder, write_version
from quotelake.schema import BARS, TICKS
from quotelake.sources.dataset import Dataset


def ticks_to_minute_bars(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build minute bars from the recorded ticks and save them as a bar table.

    OHLC values come from last trade prices. Volume and turnover are the increases in the ticks'
    cumulative totals. Minutes without a priced tick produce no bar.
    """
    bars = open_store(spark, output).bars
    bars.put(candles.bars_from_ticks(Dataset(spark, folder).live(TICKS)))
    return bars.live()


def resample_hourly_bars(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Resample minute bars to hourly bars and save them as a bar table.

    Hours are aligned to UTC. Minute bars without four finite OHLC prices are excluded, and an
    incomplete hour still produces a bar.
    """
    bars = open_store(spark, output).bars
    bars.put(candles.resample(Dataset(spark, folder).live(BARS)))
    return bars.live()


def resample_weekly_bars(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Resample daily bars to exchange-local weeks and save them as a bar table."""
    data = Dataset(spark, folder)
    bars = open_store(spark, output).bars
    bars.put(candles.resample_to_weeks(data.live(BARS), data.read("exchange_codes")))
    return bars.live()


def daily_bars_by_session(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate minute bars by trading day, assigning evening sessions to the next trading day.

    Grouping by calendar day would separate a night session from its settlement day. Off-session
    bars are excluded, and ``minute_bars`` shows how complete each day is.
    """
    data = Dataset(spark, folder)
    return candles.resample_to_trading_days(
        data.live(BARS), data.read("trading_sessions")
    )


def aligned_daily_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Align the daily closes of each series to its exchange's trading days, forward-filling gaps.

    Portfolio metrics need a price for every series on every day. Future prices are never used;
    ``source_day`` is the day on which each close was observed.
    """
    data = Dataset(spark, folder)
    return sessions.forward_fill_daily_closes(
        data.live(BARS), data.read("exchange_codes"), data.read("trading_sessions")
    )


def quote_at_bar_close(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each minute bar to the last quote before its close, to simulate realistic fills.

    The best prices and sizes all come from a single tick, and ``quote_age_micros`` measures its
    staleness. Bars with no earlier tick are kept with null quote columns.
    """
    data = Dataset(spark, folder)
    return quotes.join_closing_quotes(data.live(BARS), data.live(TICKS))


def daily_liquidity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time-weighted spread and order book depth per tick series and day.

    These estimate trading costs. Each quote is weighted by its duration, capped at one minute to
    exclude breaks and outages. The spread is in basis points of the mid price.
    """
    return quotes.compute_daily_liquidity(Dataset(spark, folder).live(TICKS))


def bar_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute returns, 20-bar moving averages, volatility and drawdown over each entire series.

    No value depends on a later bar, so there is no look-ahead bias in backtests. Bars without a
    positive close are skipped, and incomplete windows yield null.
    """
    return indicators.with_indicators(Dataset(spark, folder).live(BARS))


def continuous_contracts(
    spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Build a back-adjusted daily series per futures product, rolling on highest open interest.

    Each contract trades for a limited time, so long backtests need them spliced. ``rolled`` marks
    a change of symbol, and ``adjusted_close`` is scaled so that rolls do not appear as returns.
    """
    return futures.build_continuous_series(Dataset(spark, folder).live(BARS), zone)


def merged_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all live bars and ticks as one event sequence, ordered by when they became available.

    Each run adds a ``merged_history/version=N`` folder. A backtest can replay it by ``position``
    without look-ahead bias, because each bar is ordered by its end time, ``known_at``.
    """
    data = Dataset(spark, folder)
    events = quotes.build_event_sequence(
        data.live(BARS), data.live(TICKS), data.read("interval_codes")
    )
    return write_version(events, resolve_output_folder(spark, output), "merged_history")
