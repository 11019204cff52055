"""Summary statistics for the series, instruments and partitions in a store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, isnull, lit, when

from quotelake.functions.times import to_wall_clock
from quotelake.functions.values import is_live, all_not_null, zero_if_null
from quotelake.operators.ordered import (
    count_after,
    max_after,
    with_global_row_number,
    with_running_aggregates,
)
from quotelake.operators.reconcile import prune_stored_by_feed
from quotelake.operators.records import live, union_all
from quotelake.schema import BARS, INSTRUMENT_COLUMNS, RecordType
from quotelake.workspace import materialize_if_large

EXTENT_TYPES = {
    "row_count": "bigint",
    "start_datetime": "timestamp_ntz",
    "end_datetime": "timestamp_ntz",
}


def extent_aggs(time_col: Column | str = "datetime") -> list[Column]:
    """Return aggregates for the count, minimum and maximum of the non-null timestamps."""
    return [
        count(time_col).alias("row_count"),
        F.min(time_col).alias("start_datetime"),
        F.max(time_col).alias("end_datetime"),
    ]


def live_extent_aggs() -> list[Column]:
    """Return ``extent_aggs`` over live rows; a fully soft-deleted group gets a count of 0."""
    return extent_aggs(when(is_live(), col("datetime")))


def merged_extent_aggs() -> list[Column]:
    """Return aggregates that merge the extents of disjoint sets of rows."""
    return [
        zero_if_null(F.sum("row_count")).alias("row_count"),
        F.min("start_datetime").alias("start_datetime"),
        F.max("end_datetime").alias("end_datetime"),
    ]


def sum_aggs(*col_names: str) -> list[Column]:
    """Return aggregates that sum each column, keeping its name and defaulting to 0."""
    return [zero_if_null(F.sum(name)).alias(name) for name in col_names]


def compute_series_extents(stored: DataFrame, record_type: RecordType) -> DataFrame:
    """Compute the count and time range of live rows for each series that has any."""
    return live(stored).groupBy(record_type.series).agg(*extent_aggs())


def format_overview(
    extents: DataFrame, series: Sequence[str], time_zone: str
) -> DataFrame:
    """Sort extents by series, adding a ``position`` and start and end times in ``time_zone``."""
    return with_global_row_number(extents, series).select(
        *series,
        *EXTENT_TYPES,
        to_wall_clock("start_datetime", time_zone).alias("db_start"),
        to_wall_clock("end_datetime", time_zone).alias("db_end"),
        "position",
    )


def overview(stored: DataFrame, record_type: RecordType, time_zone: str) -> DataFrame:
    """Return a sorted summary of every series with live rows. Fully deleted series are omitted."""
    return format_overview(
        compute_series_extents(stored, record_type), record_type.series, time_zone
    )


def count_requested_rows(
    stored: DataFrame, requests: DataFrame, record_type: RecordType
) -> DataFrame:
    """Count the live rows, and the periods containing them, for each series in ``requests``."""
    period_counts = (
        live(stored)
        .groupBy(*record_type.series, record_type.period().alias("period"))
        .agg(count("*").alias("live_rows"), lit(1).alias("periods"))
    )
    valid_requests = requests.filter(all_not_null(record_type.series))
    return (
        union_all(
            [
                period_counts,
                valid_requests.selectExpr(*record_type.series, "1 AS request_count"),
            ]
        )
        .groupBy(*record_type.labelled_series())
        .agg(*sum_aggs("request_count", "live_rows", "periods"))
        .filter("request_count > 0")
    )


def compute_period_counts(stored: DataFrame, record_type: RecordType) -> DataFrame:
    """Count the stored rows, live rows and live series in each period."""
    return (
        stored.groupBy(record_type.period().alias("period"), *record_type.series)
        .agg(count("*").alias("stored_rows"), count_if(is_live()).alias("live_rows"))
        .withColumn("live_series", expr("int(live_rows > 0)"))
        .groupBy("period")
        .agg(*sum_aggs("stored_rows", "live_rows", "live_series"))
    )


def summarise_periods(
    stored: DataFrame, feed: DataFrame, record_type: RecordType
) -> DataFrame:
    """Return each period's stored counts, with the number of total and new keys in ``feed``."""
    existing_keys = prune_stored_by_feed(stored, feed, record_type).selectExpr(
        *record_type.key, "true AS known"
    )
    feed_counts = (
        union_all([feed.selectExpr(*record_type.key, "true AS sent"), existing_keys])
        .groupBy(record_type.key)
        .agg(bool_or("sent").alias("sent"), bool_or("known").alias("known"))
        .filter("sent")
        .groupBy(record_type.period().alias("period"))
        .agg(count("*").alias("feed_keys"), count_if(isnull("known")).alias("new_keys"))
    )
    return (
        union_all([compute_period_counts(stored, record_type), feed_counts])
        .groupBy(lit(record_type.kind).alias("kind"), "period")
        .agg(
            *sum_aggs(
                "stored_rows", "live_rows", "live_series", "feed_keys", "new_keys"
            )
        )
    )


def build_instrument_catalog(
    stored_bars: DataFrame, stored_ticks: DataFrame
) -> DataFrame:
    """Return each instrument's latest name, bar intervals, live row counts and time range."""
    bar_extents = compute_series_extents(stored_bars, BARS).withColumn(
        "bar_rows", col("row_count")
    )
    # Group by name first: string buffers would force the large aggregation to be sort-based.
    tick_extents = (
        live(stored_ticks)
        .groupBy(*INSTRUMENT_COLUMNS, "name")
        .agg(*extent_aggs(), count("*").alias("tick_rows"))
    )
    return (
        union_all([bar_extents, tick_extents])
        .groupBy(INSTRUMENT_COLUMNS)
        .agg(
            expr("max_by(name, end_datetime) FILTER (WHERE name != '') AS name"),
            expr(
                "listagg(bar_interval, ',') WITHIN GROUP (ORDER BY bar_interval) bar_intervals"
            ),
            *sum_aggs("bar_rows", "tick_rows"),
            *merged_extent_aggs(),
        )
        .drop("row_count")
    )


def find_lagging_series(stored_bars: DataFrame) -> DataFrame:
    """Find series that lag others of the same exchange and interval, and by how many timestamps."""
    peer_keys = ["exchange", "bar_interval"]
    bars = live(stored_bars)
    peer_times = bars.select(*peer_keys, "datetime").distinct()
    series_ends = bars.groupBy(BARS.series).agg(F.max("datetime").alias("datetime"))
    # A peer timestamp has a null symbol, so it sorts before any series ending at that time.
    timeline = with_running_aggregates(
        materialize_if_large(union_all([peer_times, series_ends])),
        peer_keys,
        ["datetime", "symbol"],
        target_datetime=max_after("datetime"),
        times_behind=count_after(isnull("symbol")),
    )
    return timeline.filter("symbol IS NOT NULL AND times_behind > 0").selectExpr(
        *BARS.series, "datetime AS last_datetime", "target_datetime", "times_behind"
    )
