"""Initialize a store and ingest bar and tick feeds into it."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from quotelake.functions.times import DEFAULT_ZONE
from quotelake.functions.values import is_live
from quotelake.operators import overview, records
from quotelake.operators.ordered import with_global_row_number
from quotelake.plans.outputs import (
    for_bars_and_ticks,
    open_store,
    resolve_output_folder,
    restored_table,
)
from quotelake.schema import BARS, RECORD_TYPES, TICKS, RecordType
from quotelake.sources.dataset import Dataset
from quotelake.store import MarketStore, MarketTable
from quotelake.workspace import run_concurrently

EXAMPLE_SERIES = {"symbol": "qva2501", "exchange": "XFA", "bar_interval": "1h"}


def init_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return table counts after creating a store, and again after loading and reopening it.

    Opening a store creates missing tables and never modifies data, so any client can do it at any
    time. The result has one row per ``stage`` and table, with counts of stored rows, live rows and
    partitions.
    """

    def summarize_tables(stage: str, store: MarketStore) -> list[DataFrame]:
        return [
            store.of(record_type)
            .rows()
            .groupBy("period")
            .agg(
                count("*").alias("stored_rows"), count_if(is_live()).alias("live_rows")
            )
            .agg(
                lit(stage).alias("stage"),
                lit(f"{record_type.kind}s").alias("table_name"),
                *overview.sum_aggs("stored_rows", "live_rows"),
                count("*").alias("periods"),
            )
            for record_type in RECORD_TYPES
        ]

    dataset = Dataset(spark, folder)
    root = resolve_output_folder(spark, output)
    initial_summaries = summarize_tables("created", open_store(spark, root))
    run_concurrently(
        spark,
        *(
            partial(restored_table, dataset, record_type, root)
            for record_type in RECORD_TYPES
        ),
    )
    return records.union_all(
        initial_summaries + summarize_tables("reopened", open_store(spark, root))
    )


def save_bars(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Validate and upsert the bar feed, then return the table, including soft-deleted rows.

    The table is initialized from the stored bars. A save call containing a null key is rejected in
    full and logged in ``rejected_bar_calls``. Among the remaining rows, the one with the highest
    ``seq`` per key is upserted as a live row, so corrections and late-arriving bars always apply.
    """
    return _save_feed(Dataset(spark, folder), BARS, output).rows()


def save_ticks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate and upsert the tick feed, then return the table, including soft-deleted rows.

    Follows the same rules as ``save_bars``, with rejections logged in ``rejected_tick_calls``.
    Distinct ticks with the same series and timestamp are deduplicated to the last one sent; use
    ``tick_collisions`` to find them before saving.
    """
    return _save_feed(Dataset(spark, folder), TICKS, output).rows()


def save_then_load_bars(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    zone: str = DEFAULT_ZONE,
    series: Mapping[str, str] = EXAMPLE_SERIES,
    start: datetime = datetime(2024, 10, 25, 9),
    end: datetime = datetime(2024, 11, 5, 14),
) -> DataFrame:
    """Save the full bar feed, then load one series between two wall-clock times in ``zone``.

    This is the end-to-end path from a feed to a backtest. ``output`` is the store path, both bounds
    are inclusive, and ``position`` is the row number of each live bar in chronological order.
    """
    bars_df = _save_feed(Dataset(spark, folder), BARS, output, zone).load(
        start, end, **series
    )
    return with_global_row_number(bars_df, ["datetime"]).select(
        "datetime", "position", *bars_df.columns[1:]
    )


def reconcile_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save both feeds and reconcile them with the store per series. Rejected calls stay pending."""
    dataset = Dataset(spark, folder)
    root = resolve_output_folder(spark, output)

    def save_and_reconcile(record_type: RecordType) -> DataFrame:
        report_df = _save_feed(dataset, record_type, root).reconcile(
            dataset.feed(record_type)
        )
        return report_df.select(
            *record_type.labelled_series(), "submitted", "applied", "pending"
        )

    return for_bars_and_ticks(spark, save_and_reconcile)


def partition_bars_by_month(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the stored bars and summarize each monthly partition."""
    return _summarize_partitions(restored_table(Dataset(spark, folder), BARS, output))


def partition_ticks_by_day(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the stored ticks and summarize each daily partition."""
    return _summarize_partitions(restored_table(Dataset(spark, folder), TICKS, output))


def upsert_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert feed rows with non-null keys into the stored bars, without writing a table."""
    return _merged(Dataset(spark, folder), BARS)


def upsert_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert feed rows with non-null keys into the stored ticks, without writing a table."""
    return _merged(Dataset(spark, folder), TICKS)


def conform_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Conform every row of the bar feed to the storage schema."""
    return records.mark_live(
        records.conform_to_schema(Dataset(spark, folder).feed(BARS), BARS)
    )


def conform_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Conform every row of the tick feed to the storage schema."""
    return records.mark_live(
        records.conform_to_schema(Dataset(spark, folder).feed(TICKS), TICKS)
    )


def _save_feed(
    dataset: Dataset,
    record_type: RecordType,
    output: str | None,
    zone: str = DEFAULT_ZONE,
) -> MarketTable:
    table = restored_table(dataset, record_type, output, zone)
    table.save_calls(dataset.feed(record_type))
    return table


def _merged(dataset: Dataset, record_type: RecordType) -> DataFrame:
    latest_df = records.latest_per_key(
        dataset.keyed_feed(record_type), record_type.key
    ).select(record_type.columns)
    return records.upsert(
        dataset.stored(record_type), records.mark_live(latest_df), record_type.key
    )


def _summarize_partitions(table: MarketTable) -> DataFrame:
    return table.rows().groupBy("period").agg(*overview.extent_aggs())
