"""Align bars and ticks with the trading calendar of their exchange.

Sessions may be overlapping, adjacent or empty, so each exchange's timeline is split into disjoint
intervals at every open and close. Each timestamp falls in exactly one interval, which is looked up
with an equi-join on exchange and UTC day. Window functions here run over the calendar, whose size
is independent of the market data volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from quotelake.functions.times import (
    DAY,
    MINUTE,
    to_calendar_date,
    from_micros,
    is_known_zone,
    to_micros,
    to_wall_clock,
)
from quotelake.functions.values import is_finite, floor_div
from quotelake.operators.joins import skew_aware_join
from quotelake.operators.ordered import last_before, with_running_aggregates
from quotelake.operators.records import filter_by_interval, union_all
from quotelake.schema import INSTRUMENT_COLUMNS, TICKS
from quotelake.workspace import checkpoint, materialize_if_large

# Sentinel in microseconds for the unbounded intervals before and after the calendar.
_UNBOUNDED_MICROS = 1 << 62


def build_session_intervals(sessions: DataFrame) -> DataFrame:
    """Split each exchange's timeline into disjoint ``[start, stop)`` intervals, in microseconds.

    Each has ``is_open``, the ``previous_close`` at or before it and the ``next_open`` after it.
    """
    closes = sessions.selectExpr("exchange", "close_time AS closed")
    events = union_all(
        [
            sessions.select("*", to_micros("open_time").alias("start")),
            closes.withColumn("start", to_micros("closed")),
            sessions.select("exchange", lit(-_UNBOUNDED_MICROS).alias("start")),
        ]
    )
    boundaries = (
        events.repartition("exchange")
        .groupBy("exchange", "start")
        .agg(
            *(F.max(name).alias(name) for name in ("open_time", "close_time", "closed"))
        )
    )
    open_until = to_micros(F.max("close_time").over(_cumulative_window()))
    return boundaries.select(
        "exchange",
        "start",
        coalesce(
            F.min("start").over(_following_window()), lit(_UNBOUNDED_MICROS)
        ).alias("stop"),
        coalesce(open_until > col("start"), lit(False)).alias("is_open"),
        F.max("closed").over(_cumulative_window()).alias("previous_close"),
        F.min("open_time").over(_following_window()).alias("next_open"),
    )


def filter_off_session(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return rows timestamped outside all sessions, adding ``previous_close`` and ``next_open``."""
    off_session = _join_to_intervals(
        df, build_session_intervals(sessions), sessions, "left"
    ).filter("is_open IS NOT TRUE")
    return off_session.select(*df.columns, "previous_close", "next_open")


def with_trading_day(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return in-session rows with their ``trading_day``, using the earliest if sessions overlap."""
    session_ranges = sessions.select(
        "exchange",
        "trading_day",
        to_micros("open_time").alias("opens"),
        to_micros("close_time").alias("closes"),
    ).filter("opens < closes")
    sessions_by_day = session_ranges.withColumn(
        "day", _explode_days(col("opens"), col("closes") - 1)
    )
    trading_intervals = (
        build_session_intervals(sessions)
        .withColumn("day", floor_div("start", DAY))
        .join(sessions_by_day, ["exchange", "day"])
        .filter("start >= opens AND start < closes")
        .groupBy("exchange", "start", "stop")
        .agg(F.min("trading_day").alias("trading_day"))
    )
    return _join_to_intervals(df, trading_intervals, sessions, "inner").select(
        *df.columns, "trading_day"
    )


def with_local_day(df: DataFrame, exchange_codes: DataFrame) -> DataFrame:
    """Add the exchange's local date as ``local_day``, dropping rows with no valid ``time_zone``."""
    joined = skew_aware_join(
        df, exchange_codes.filter(is_known_zone("time_zone")), ["exchange"]
    )
    return joined.withColumn(
        "local_day", to_calendar_date(to_wall_clock("datetime", col("time_zone")))
    )


def find_minute_gaps(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Find gaps in the minute bars of each series, counting only trading minutes.

    Each bar is assigned its exchange's cumulative count of trading minutes. A jump in that count
    between consecutive bars indicates a gap, which avoids generating every expected minute.
    """
    bar_times = filter_by_interval(bars, "1m").select(TICKS.key)
    endpoints = bar_times.groupBy(INSTRUMENT_COLUMNS).agg(
        expr("array(min(datetime), max(datetime)) AS ends")
    )
    endpoints = endpoints.selectExpr(
        *INSTRUMENT_COLUMNS, "explode(ends) AS datetime", "true AS is_end"
    )
    joined = _join_to_intervals(
        union_all([bar_times, endpoints]),
        _build_open_minute_intervals(sessions),
        sessions,
        "inner",
    )

    # The first whole minute at or after the bar, and strictly after it, capped at stop_minute.
    bar_minute = least(_ceil_to_minute(col("moment")), "stop_minute")
    minute_after = least(_ceil_to_minute(col("moment") + 1), "stop_minute")
    count_offset = col("minutes_before") - col("start_minute")
    next_minute = when(minute_after < col("stop_minute"), minute_after).otherwise(
        col("reopens")
    )
    previous_minute = when(bar_minute > col("start_minute"), bar_minute - 1).otherwise(
        col("last_open")
    )
    # Unaligned and off-session bars cover no minute, so they only matter as series endpoints.
    positions = joined.filter((bar_minute < minute_after) | col("is_end")).select(
        *TICKS.key,
        struct(
            (count_offset + bar_minute).alias("count"), previous_minute.alias("minute")
        ).alias("behind"),
        struct(
            (count_offset + minute_after).alias("count"), next_minute.alias("minute")
        ).alias("ahead"),
    )
    return (
        with_running_aggregates(
            materialize_if_large(positions),
            INSTRUMENT_COLUMNS,
            ["datetime"],
            previous=last_before("ahead"),
        )
        .filter("behind.count > previous.count")
        .select(
            *INSTRUMENT_COLUMNS,
            from_micros(col("previous.minute") * MINUTE).alias("gap_start"),
            from_micros(col("behind.minute") * MINUTE).alias("gap_end"),
            expr("behind.count - previous.count AS missing_bars"),
        )
    )


def forward_fill_daily_closes(
    bars: DataFrame, exchange_codes: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Forward-fill each series' daily close over all trading days from its first to last bar."""
    daily_bars = filter_by_interval(bars, "d").filter(is_finite("close_price"))
    closes = (
        with_local_day(daily_bars, exchange_codes)
        .groupBy(*INSTRUMENT_COLUMNS, col("local_day").alias("source_day"))
        .agg(max_by("close_price", "datetime").alias("close_price"))
    )
    # Each series now has at most one row per calendar day, which bounds the window size.
    next_source_day = lead("source_day").over(
        Window.partitionBy(INSTRUMENT_COLUMNS).orderBy("source_day")
    )
    filled_closes = closes.withColumn(
        "last_day", coalesce(next_source_day - 1, "source_day")
    ).withColumn("trading_day", explode(sequence("source_day", "last_day")))
    join_keys = ["exchange", "trading_day"]
    return skew_aware_join(
        filled_closes, sessions.select(join_keys).distinct(), join_keys, "left_semi"
    ).selectExpr(
        *INSTRUMENT_COLUMNS,
        "trading_day",
        "close_price",
        "source_day",
        "source_day < trading_day carried",
    )


def _build_open_minute_intervals(sessions: DataFrame) -> DataFrame:
    """Build session intervals with their whole trading minutes, ``[start_minute, stop_minute)``.

    ``minutes_before`` counts the trading minutes in earlier intervals, ``last_open`` is the latest
    of those, and ``reopens`` is the first trading minute in a later interval.
    """
    start_minute = _ceil_to_minute(col("start"))
    stop_minute = when(col("is_open"), _ceil_to_minute(col("stop"))).otherwise(
        start_minute
    )
    minute_count = stop_minute - start_minute
    preceding_window = _cumulative_window().rowsBetween(Window.unboundedPreceding, -1)
    return build_session_intervals(sessions).select(
        "exchange",
        "start",
        "stop",
        start_minute.alias("start_minute"),
        stop_minute.alias("stop_minute"),
        (F.sum(minute_count).over(_cumulative_window()) - minute_count).alias(
            "minutes_before"
        ),
        F.max(when(minute_count > 0, stop_minute - 1))
        .over(preceding_window)
        .alias("last_open"),
        F.min(when(minute_count > 0, start_minute))
        .over(_following_window())
        .alias("reopens"),
    )


def _join_to_intervals(
    df: DataFrame, intervals: DataFrame, sessions: DataFrame, how: str
) -> DataFrame:
    """Join each row to the interval containing ``moment``, its timestamp in microseconds."""
    boundaries = sessions.select(
        explode(array("open_time", "close_time")).alias("edge")
    )
    min_micros, max_micros = boundaries.agg(
        to_micros(F.min("edge")), to_micros(F.max("edge"))
    ).first()

    def clamp_to_calendar(micros: Column) -> Column:
        """Clamp a timestamp to the calendar's range to bound the number of exploded days."""
        return least(greatest(micros, lit(min_micros or 0)), lit(max_micros or 0))

    intervals_by_day = checkpoint(intervals).withColumn(
        "_day",
        _explode_days(
            clamp_to_calendar(col("start")), clamp_to_calendar(col("stop") - 1)
        ),
    )
    df = df.withColumn("moment", to_micros("datetime"))
    df = df.withColumn("_day", floor_div(clamp_to_calendar(col("moment")), DAY))
    candidates = skew_aware_join(df, intervals_by_day, ["exchange", "_day"], how)
    return candidates.filter("start IS NULL OR moment >= start AND moment < stop")


def _explode_days(start_micros: Column, end_micros: Column) -> Column:
    return explode(sequence(floor_div(start_micros, DAY), floor_div(end_micros, DAY)))


def _ceil_to_minute(micros: Column) -> Column:
    """Convert epoch microseconds to epoch minutes, rounding up."""
    return floor_div(micros + (MINUTE - 1), MINUTE)


def _cumulative_window() -> WindowSpec:
    return Window.partitionBy("exchange").orderBy("start")


def _following_window() -> WindowSpec:
    descending_window = Window.partitionBy("exchange").orderBy(desc("start"))
    return descending_window.rowsBetween(Window.unboundedPreceding, -1)
