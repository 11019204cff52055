"""Data quality checks for stored bars and ticks. Saves do not reject invalid values."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    isnull,
    when,
)

from quotelake.functions.times import HOUR, MINUTE, add_micros, floor_time, is_off_grid
from quotelake.functions.values import (
    finite_or_null,
    is_finite,
    is_quoted,
    price_or_null,
)
from quotelake.operators.joins import skew_aware_join
from quotelake.operators.records import filter_by_interval
from quotelake.operators.thinning import with_time_bucket
from quotelake.schema import (
    ACTIVITY_COLUMNS,
    BAR_PRICE_COLUMNS,
    BARS,
    BOOK_LEVELS,
    BOOK_PRICE_COLUMNS,
    BOOK_VOLUME_COLUMNS,
    INSTRUMENT_COLUMNS,
    TICKS,
)
from quotelake.workspace import materialize_if_large

# Bar start times must be aligned to a multiple of their interval.
_INTERVAL_MICROS = {"1m": MINUTE, "1h": HOUR}


def find_bar_violations(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated rule. Only finite values are compared."""
    rules = {
        "missing_value": _any_of(f"{name} IS NULL" for name in BARS.measures),
        "price_not_positive": _any_of(f"{name} <= 0" for name in BAR_PRICE_COLUMNS),
        "negative_activity": _any_of(f"{name} < 0" for name in ACTIVITY_COLUMNS),
        "high_below_low": expr("high_price < low_price"),
        "outside_range": _any_of(
            f"{name} > high_price OR {name} < low_price"
            for name in ("open_price", "close_price")
        ),
        "off_grid": reduce(
            or_,
            (
                (col("bar_interval") == interval) & is_off_grid("datetime", step)
                for interval, step in _INTERVAL_MICROS.items()
            ),
        ),
    }
    return _explode_violations(
        bars.withColumns({n: finite_or_null(n) for n in BARS.measures}), BARS.key, rules
    )


def find_tick_violations(ticks: DataFrame) -> DataFrame:
    """Return one row per tick and violated rule. Prices are compared only if both are present."""
    rules = {
        "no_price": isnull("last_price"),
        "crossed_book": expr("bid_price_1 > ask_price_1"),
        "unordered_book": _any_of(
            f"bid_price_{n} >= bid_price_{n - 1} OR ask_price_{n} <= ask_price_{n - 1}"
            for n in BOOK_LEVELS[1:]
        ),
        "outside_limits": expr("last_price > limit_up OR last_price < limit_down"),
        "negative_size": _any_of(
            f"{name} < 0" for name in ["volume", "last_volume", *BOOK_VOLUME_COLUMNS]
        ),
    }
    price_cols = ["last_price", "limit_up", "limit_down", *BOOK_PRICE_COLUMNS]
    return _explode_violations(
        ticks.withColumns({n: price_or_null(n) for n in price_cols}), TICKS.key, rules
    )


def reconcile_bars_with_ticks(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """For each minute bar with ticks, return their price range and the count outside the bar's range.

    The join key includes the clock minute, which also spreads a skewed series over many tasks. An
    unaligned bar overlaps two minutes and is joined to both. In all other minutes the exact tick
    time does not matter, so ticks are pre-aggregated by price.
    """
    bars = filter_by_interval(bars, "1m").filter(is_finite("low_price", "high_price"))
    bar_end = add_micros("datetime", MINUTE - 1)
    minutes = array_distinct(
        array(*(floor_time(t, MINUTE) for t in ("datetime", bar_end)))
    )
    bar_minutes = bars.select(
        *TICKS.key, "low_price", "high_price", explode(minutes).alias("minute")
    )
    split_minutes = bar_minutes.filter(is_off_grid("datetime", MINUTE)).withColumn(
        "datetime", col("minute")
    )
    tick_counts = materialize_if_large(
        with_time_bucket(
            ticks.filter(is_quoted("last_price")),
            split_minutes,
            INSTRUMENT_COLUMNS,
            MINUTE,
        )
        .groupBy(*INSTRUMENT_COLUMNS, "place", "last_price")
        .agg(count("*").alias("ticks"))
        .withColumn("minute", floor_time("place", MINUTE))
    )
    outside_count = expr(
        "if(last_price < low_price OR last_price > high_price, ticks, 0)"
    )
    return (
        skew_aware_join(tick_counts, bar_minutes, [*INSTRUMENT_COLUMNS, "minute"])
        .filter(col("place").between(col("datetime"), bar_end))
        .groupBy(TICKS.key)
        .agg(
            F.sum("ticks").alias("tick_count"),
            F.min("last_price").alias("tick_low"),
            F.max("last_price").alias("tick_high"),
            F.sum(outside_count).alias("ticks_outside"),
        )
    )


def _any_of(conditions: Iterable[str]) -> Column:
    return expr(" OR ".join(conditions))


def _explode_violations(
    df: DataFrame, key: list[str], rules: Mapping[str, Column]
) -> DataFrame:
    violations = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return df.select(*key, explode(violations).alias("problem")).filter(
        "problem IS NOT NULL"
    )
