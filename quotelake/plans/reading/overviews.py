"""Jobs that summarise the contents of a store."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.times import DEFAULT_ZONE
from quotelake.operators import overview
from quotelake.operators.ordered import with_global_row_number
from quotelake.plans.outputs import for_bars_and_ticks
from quotelake.schema import COMBINED_SERIES_COLUMNS, BARS, TICKS, RecordType
from quotelake.sources.dataset import Dataset


def bar_overview(
    spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the live row count and first and last timestamp per bar series, sorted by series.

    This shows what can be loaded. Fully deleted series are omitted. Tags sort lexicographically, so
    '1h' comes before '1m'. ``db_start`` and ``db_end`` are local times in ``zone``.
    """
    return overview.overview(Dataset(spark, folder).stored(BARS), BARS, zone)


def tick_overview(
    spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the live row count and first and last timestamp per tick series, sorted by series.

    Fully deleted series are omitted. ``db_start`` and ``db_end`` are local times in ``zone``.
    """
    return overview.overview(Dataset(spark, folder).stored(TICKS), TICKS, zone)


def sort_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return all stored series, including deleted ones, with a global row number in tag order."""
    data = Dataset(spark, folder)
    series = for_bars_and_ticks(
        spark, lambda record: data.stored(record).select(record.labelled_series())
    )
    return with_global_row_number(series.distinct(), COMBINED_SERIES_COLUMNS)


def instrument_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List each instrument with its current name, bar intervals and live history.

    The catalog covers both tables and helps select instruments to backtest. The name is the latest
    non-empty name in the instrument's ticks.
    """
    data = Dataset(spark, folder)
    return overview.build_instrument_catalog(data.stored(BARS), data.stored(TICKS))


def partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise stored rows and incoming feed keys per partition (month for bars, day for ticks).

    This shows which partitions a save would touch and which hold mostly deleted rows. ``new_keys``
    counts the ``feed_keys`` with no stored row, live or soft-deleted.
    """
    data = Dataset(spark, folder)

    def summarise_partitions(record: RecordType) -> DataFrame:
        return overview.summarise_periods(
            data.stored(record), data.keyed_feed(record), record
        )

    return for_bars_and_ticks(spark, summarise_partitions)


def backfill_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Find the bar series that lag behind their exchange, with the range to backfill.

    Each series is compared with all series of the same exchange and interval. The backfill runs
    from ``last_datetime`` (exclusive) to the group's latest timestamp, ``target_datetime``, and is
    expected to add ``times_behind`` bars.
    """
    return overview.find_lagging_series(Dataset(spark, folder).stored(BARS))
