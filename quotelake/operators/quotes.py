"""Order book analytics: closing quotes for bars, daily liquidity and backtest event sequences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, max_by, struct

from quotelake.functions.times import (
    MINUTE,
    SECOND,
    add_micros,
    to_calendar_date,
    is_off_grid,
    micros_between,
)
from quotelake.functions.values import is_positive, zero_if_null, quantity_or_null
from quotelake.operators.joins import skew_aware_join
from quotelake.operators.ordered import (
    first_after,
    last_before,
    with_global_row_number,
    with_running_aggregates,
)
from quotelake.operators.records import filter_by_interval, union_all
from quotelake.operators.thinning import with_time_bucket
from quotelake.schema import (
    COMBINED_SERIES_COLUMNS,
    BARS,
    BOOK_LEVELS,
    INSTRUMENT_COLUMNS,
    TICKS,
)
from quotelake.workspace import materialize_if_large

BEST_QUOTE = ["bid_price_1", "ask_price_1", "bid_volume_1", "ask_volume_1"]


def join_closing_quotes(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """As-of join each minute bar to the last tick strictly before its end, with no staleness limit.

    Only the last tick of each minute is a candidate, unless an unaligned bar ends within that minute.
    """
    bar_ends = filter_by_interval(bars, "1m").select(
        *TICKS.key,
        "close_price",
        add_micros("datetime", MINUTE).alias("moment"),
        lit(False).alias("is_tick"),
    )
    unaligned_ends = bar_ends.filter(is_off_grid("moment", MINUTE)).withColumn(
        "datetime", col("moment")
    )
    candidates = materialize_if_large(
        with_time_bucket(ticks, unaligned_ends, INSTRUMENT_COLUMNS, MINUTE)
        .groupBy(*INSTRUMENT_COLUMNS, "place")
        .agg(
            *(
                max_by(name, "datetime").alias(name)
                for name in ["datetime", *BEST_QUOTE]
            )
        )
    )
    quotes = candidates.select(
        *INSTRUMENT_COLUMNS,
        struct(col("datetime").alias("time"), *BEST_QUOTE).alias("quote"),
        col("datetime").alias("moment"),
        lit(True).alias("is_tick"),
    )
    matched = with_running_aggregates(
        union_all([bar_ends, quotes]),
        INSTRUMENT_COLUMNS,
        ["moment", "is_tick"],
        quote=last_before("quote"),
    )
    return matched.filter("NOT is_tick").select(
        *TICKS.key,
        "close_price",
        col("quote.time").alias("quote_time"),
        micros_between("quote.time", "moment").alias("quote_age_micros"),
        *(f"quote.{name}" for name in BEST_QUOTE),
    )


def compute_daily_liquidity(
    ticks: DataFrame, max_duration_micros: int = MINUTE
) -> DataFrame:
    """Compute the time-weighted spread and five-level depth per instrument and UTC day.

    A quote is weighted by the time until the next one that day, capped at ``max_duration_micros``.
    """

    def total_depth(side: str) -> Column:
        return sum(
            zero_if_null(quantity_or_null(f"{side}_volume_{level}"))
            for level in BOOK_LEVELS
        )

    metrics = {
        "spread_bps": expr(
            "20000 * (ask_price_1 - bid_price_1) / (ask_price_1 + bid_price_1)"
        ),
        "bid_depth": total_depth("bid"),
        "ask_depth": total_depth("ask"),
    }
    day_keys = [*INSTRUMENT_COLUMNS, "utc_day"]
    quotes = (
        ticks.filter(is_positive("bid_price_1", "ask_price_1"))
        .filter("bid_price_1 <= ask_price_1")
        .withColumns({"utc_day": to_calendar_date("datetime"), **metrics})
        .select(*day_keys, "datetime", *metrics)
    )
    duration = least(
        zero_if_null(micros_between("datetime", "replaced")), lit(max_duration_micros)
    )
    return (
        with_running_aggregates(
            quotes, day_keys, ["datetime"], replaced=first_after("datetime")
        )
        .withColumn("life", duration)
        .groupBy(day_keys)
        .agg(
            count("*").alias("quote_count"),
            F.sum("life").alias("covered_micros"),
            *(
                expr(f"try_divide(sum({name} * life), sum(life)) AS {name}")
                for name in metrics
            ),
        )
    )


def build_event_sequence(
    bars: DataFrame, ticks: DataFrame, interval_codes: DataFrame
) -> DataFrame:
    """Merge bars and ticks in the order they became available, numbered by ``position``.

    A bar becomes available at its end time and sorts before ticks with that timestamp. Bars whose
    interval is missing from ``interval_codes`` have no end time and are dropped.
    """
    bar_duration = col("step_seconds").cast("bigint") * SECOND
    bar_events = skew_aware_join(bars, interval_codes, ["bar_interval"]).select(
        *BARS.labelled_series(),
        "datetime",
        add_micros("datetime", bar_duration).alias("known_at"),
        col("close_price").alias("price"),
    )
    tick_events = ticks.select(
        *TICKS.labelled_series(),
        "datetime",
        col("datetime").alias("known_at"),
        col("last_price").alias("price"),
    )
    events = with_global_row_number(
        bar_events.unionByName(tick_events), ["known_at", *COMBINED_SERIES_COLUMNS]
    )
    return events.select(
        *COMBINED_SERIES_COLUMNS, "datetime", "known_at", "position", "price"
    )
