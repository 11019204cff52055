"""Import, export and migrate historical market data."""

from pyspark.sql import DataFrame, SparkSession

from quotelake import maintenance
from quotelake.functions.times import DEFAULT_ZONE
from quotelake.plans.outputs import (
    for_bars_and_ticks,
    open_store,
    resolve_output_folder,
)
from quotelake.schema import BARS, TICKS, RecordType
from quotelake.sources import bar_files, exports
from quotelake.sources.dataset import Dataset
from quotelake.sources.folder import Folder
from quotelake.sources.tick_messages import parse_messages
from quotelake.workspace import checkpoint


def import_bar_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Import historical bar files and return the live bars. Invalid lines go to ``bad_bar_lines``.

    Each line contains the three series columns, a timestamp and the seven measures. Timestamps
    without an offset are interpreted in ``zone``. Files may overlap and format the same instant
    differently; deduplication keeps the last line read for each key.
    """
    store = open_store(spark, output, zone)
    store.import_bar_lines(Dataset(spark, folder).read("bar_lines"))
    return store.bars.live()


def import_tick_messages(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Import JSON messages and return the live ticks. Invalid messages go to ``bad_tick_messages``.

    Each message is a JSON object with at least ``symbol``, ``exchange`` and ``datetime``.
    Timestamps without an offset are interpreted in ``zone``. The last message received for a key
    replaces the entire row.
    """
    store = open_store(spark, output, zone)
    store.import_tick_messages(Dataset(spark, folder).read("tick_messages"))
    return store.ticks.live()


def time_to_utc(
    spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Preview the UTC timestamp an import would parse from each data line, or null if invalid."""
    parsed_df = bar_files.parse_lines(Dataset(spark, folder).read("bar_lines"), zone)
    return parsed_df.select("line_id", "datetime")


def optional_localtime_in(
    spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Preview both UTC timestamps of each valid tick message. A missing receipt time stays null."""
    parsed_df = parse_messages(Dataset(spark, folder).read("tick_messages"), zone)
    # Checkpoint to prevent filter pushdown, which would reparse each message for every check.
    timestamps_df = checkpoint(parsed_df.select("message_id", *TICKS.times, "reason"))
    return timestamps_df.filter("reason IS NULL").drop("reason").distinct()


def export_bar_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Export all live bars to CSV with timestamps in ``zone``, and read them back.

    Each run adds a ``bar_files/version=N`` directory for downstream tools. Reading it back shows
    that the round trip is lossless: it preserves special characters in series columns, numeric
    precision and the distinction between null and NaN.
    """
    return _export_and_read_back(Dataset(spark, folder), BARS, output, zone)


def export_tick_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Export all live ticks to CSV with timestamps in ``zone``, and read them back."""
    return _export_and_read_back(Dataset(spark, folder), TICKS, output, zone)


def migrate_store(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Copy all live bars and ticks into a new store, verify the copy and summarize each series.

    Soft-deleted rows are not copied; this is the only way to purge them. ``copied_rows`` and the
    timestamps come from the new store, and ``dropped_rows`` counts the skipped rows. An interrupted
    run resumes without duplicates, and a mismatch between source and target raises an error.
    """
    dataset = Dataset(spark, folder)
    store = open_store(spark, output)
    return for_bars_and_ticks(
        spark,
        lambda record_type: maintenance.migrate(
            dataset.stored(record_type), store.of(record_type)
        ),
    )


def _export_and_read_back(
    dataset: Dataset, record_type: RecordType, output: str | None, zone: str
) -> DataFrame:
    def write_export(path: str) -> None:
        exports.write_csv(dataset.live(record_type), record_type, path, zone)

    root = Folder(dataset.spark, resolve_output_folder(dataset.spark, output))
    return exports.read_csv(
        dataset.spark,
        record_type,
        root.add_version(f"{record_type.kind}_files", write_export),
    )
