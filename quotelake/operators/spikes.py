"""Detect price spikes by sigma clipping each instrument and UTC day until convergence.

Each iteration retains a price band nested within the previous one. Only the bands therefore need
to be computed iteratively, and ticks are classified against them once at the end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    avg,
    col,
    collect_list,
    element_at,
    expr,
    greatest,
    isnull,
    least,
    lit,
    nanvl,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_element_at,
    when,
)

from quotelake.functions.times import to_calendar_date
from quotelake.functions.values import is_finite
from quotelake.operators.joins import skew_aware_join
from quotelake.schema import INSTRUMENT_COLUMNS, TICKS
from quotelake.sizes import slice_rows
from quotelake.workspace import checkpoint

_GROUP_KEYS = [*INSTRUMENT_COLUMNS, "utc_day"]
_EMPTY_BANDS_SQL = "CAST(array() AS array<struct<low: double, high: double>>)"


def detect_price_spikes(ticks: DataFrame, num_stddevs: float = 3.89) -> DataFrame:
    """Return ticks more than ``num_stddevs`` population standard deviations from the clipped mean.

    ``round_number`` is the 1-based iteration that removed the tick. There is no iteration limit.

    Prices are discrete, so even a high-volume day has few distinct levels and all iterations run
    on a histogram held in one row. Days with too many levels need one Spark job per iteration.
    """
    prices = ticks.filter(is_finite("last_price")).select(
        *TICKS.key, to_calendar_date("datetime").alias("utc_day"), "last_price"
    )
    price_levels = checkpoint(
        prices.groupBy(*_GROUP_KEYS, "last_price").agg(F.count("*").alias("ticks"))
    )
    level_counts = price_levels.groupBy(_GROUP_KEYS).count()
    large_groups = checkpoint(
        level_counts.filter(col("count") > slice_rows(ticks.sparkSession)).select(
            _GROUP_KEYS
        )
    )
    if large_groups.isEmpty():
        bands = _compute_bands_in_row(price_levels, num_stddevs)
    else:
        bands = _compute_bands_in_row(
            skew_aware_join(price_levels, large_groups, _GROUP_KEYS, "left_anti"),
            num_stddevs,
        )
        bands = bands.unionByName(
            _compute_bands_distributed(prices, large_groups, num_stddevs)
        )

    price = col("last_price")
    rounds_retained = size(F.filter("bands", lambda band: _is_within_band(band, price)))
    return (
        skew_aware_join(prices, bands.filter(size("bands") > 0), _GROUP_KEYS)
        .filter(~_is_within_band(_innermost_band(col("bands")), price))
        .select(*TICKS.key, price, (rounds_retained + 1).alias("round_number"))
    )


def _compute_bands_in_row(price_levels: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute clipping bands for groups whose distinct prices fit in a single row."""

    def update_stats(stats: Column, level: Column) -> Column:
        count = stats["count"] + level.ticks
        delta = level.last_price - stats.mean
        weight = level.ticks / count
        return struct(
            count.alias("count"),
            (stats.mean + delta * weight).alias("mean"),
            (stats.squares + stats["count"] * weight * delta * delta).alias("squares"),
        )

    def clip_outliers(state: Column, _: Column) -> Column:
        def build_next_state(stats: Column) -> Column:
            band = _build_band(
                stats.mean,
                sqrt(stats.squares / stats["count"]),
                num_stddevs,
                state.bands,
            )
            min_price, max_price = (
                element_at(state.left, index).last_price for index in (1, -1)
            )
            converged = _is_within_band(band, min_price) & _is_within_band(
                band, max_price
            )
            inliers = F.filter(
                state.left, lambda level: _is_within_band(band, level.last_price)
            )
            return struct(
                when(~converged, inliers).alias("left"),
                _append_band(state.bands, band, converged).alias("bands"),
            )

        initial_stats = expr("named_struct('count', 0L, 'mean', 0D, 'squares', 0D)")
        next_state = aggregate(
            state.left, initial_stats, update_stats, build_next_state
        )
        return when(size(state.left) > 1, next_state).otherwise(state)

    # Each iteration removes at least one price level, so one step per level is always enough.
    initial_state = struct(
        col("levels").alias("left"), expr(_EMPTY_BANDS_SQL).alias("bands")
    )
    return (
        price_levels.groupBy(_GROUP_KEYS)
        .agg(sort_array(collect_list(struct("last_price", "ticks"))).alias("levels"))
        .select(
            *_GROUP_KEYS,
            aggregate("levels", initial_state, clip_outliers).bands.alias("bands"),
        )
    )


def _compute_bands_distributed(
    prices: DataFrame, groups: DataFrame, num_stddevs: float
) -> DataFrame:
    """Compute bands for ``groups`` of any size, using one distributed aggregation per iteration."""
    prices = checkpoint(
        skew_aware_join(prices.drop("datetime"), groups, _GROUP_KEYS, "left_semi")
    )
    price, bands = col("last_price"), col("bands")
    band = _build_band(col("mean"), col("deviation"), num_stddevs, bands)
    converged = _is_within_band(band, col("lowest")) & _is_within_band(
        band, col("highest")
    )
    converged = converged | (col("lowest") == col("highest"))

    state = groups.withColumns({"bands": expr(_EMPTY_BANDS_SQL), "settled": lit(False)})
    while not (active_groups := state.filter("NOT settled")).isEmpty():
        stats = (
            skew_aware_join(prices, active_groups, _GROUP_KEYS)
            .filter((size(bands) == 0) | _is_within_band(_innermost_band(bands), price))
            .groupBy(_GROUP_KEYS)
            .agg(
                avg(price).alias("mean"),
                stddev_pop(price).alias("deviation"),
                F.min(price).alias("lowest"),
                F.max(price).alias("highest"),
            )
        )
        is_done = isnull("mean") | converged
        state = checkpoint(
            state.join(stats, _GROUP_KEYS, "left").select(
                *_GROUP_KEYS,
                _append_band(bands, band, is_done).alias("bands"),
                is_done.alias("settled"),
            )
        )
    return state.drop("settled")


def _build_band(
    mean: Column, stddev: Column, num_stddevs: float, previous_bands: Column
) -> Column:
    half_width = nanvl(stddev * num_stddevs, lit(float("inf")))
    outer_band = _innermost_band(previous_bands)
    low = greatest(mean - half_width, outer_band.low)
    high = least(mean + half_width, outer_band.high)
    return struct(low.alias("low"), high.alias("high"))


def _append_band(bands: Column, band: Column, converged: Column) -> Column:
    return when(converged, bands).otherwise(array_append(bands, band))


def _innermost_band(bands: Column) -> Column:
    return try_element_at(bands, lit(-1))


def _is_within_band(band: Column, price: Column) -> Column:
    return price.between(band.low, band.high)
