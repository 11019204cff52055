"""Streaming jobs that process available input and return a table. Reruns pick up new files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from quotelake.functions.values import is_live
from quotelake.operators.overview import live_extent_aggs
from quotelake.plans.outputs import resolve_output_folder, restored_table
from quotelake.schema import BARS, TICKS, RecordType
from quotelake.sources.dataset import Dataset
from quotelake.streaming import recorder, summaries
from quotelake.streaming.latest_quotes import LatestQuotes


def stream_save_bars(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream the bar feed into the bar table and return all rows, including soft-deleted ones.

    The row with the highest ``seq`` per key is kept regardless of arrival order. A stream cannot
    reject a whole save call, so null-key rows are quarantined individually in ``keyless_bars``.
    """
    return _run_feed_stream(Dataset(spark, folder), BARS, output)


def stream_save_ticks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream the tick feed into the tick table and return all rows, including soft-deleted ones.

    Behaves like ``stream_save_bars``, with null-key rows quarantined in ``keyless_ticks``.
    """
    return _run_feed_stream(Dataset(spark, folder), TICKS, output)


def stream_bar_journal(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream saves and deletes into a replica and count live and soft-deleted bars per series.

    There is no ordering guarantee between the two streams. Once both are processed, a key is live
    if it was saved after the last delete of its series.
    """
    return _run_journal_stream(Dataset(spark, folder), BARS, output)


def stream_tick_journal(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream saves and deletes into a replica and count live and soft-deleted ticks per series."""
    return _run_journal_stream(Dataset(spark, folder), TICKS, output)


def stream_tick_overview(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Bootstrap the tick overview from stored ticks and update it incrementally from the feed.

    Each key is counted once, so corrections and duplicates do not increase the count. Resending a
    deleted key does.
    """
    data = Dataset(spark, folder)
    overview = summaries.TickOverview(
        spark, f"{resolve_output_folder(spark, output)}/live_tick_overview"
    )
    if overview.summary.is_empty():
        overview.add(data.live(TICKS))
    overview.follow(data.feed_stream(TICKS)).awaitTermination()
    return overview.rows()


def stream_latest_quotes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest quote for each series in the tick feed.

    Intended for dashboards and risk checks. Corrections to the latest tick are applied, but a
    late-arriving tick never overwrites a newer one.
    """
    return _run_summary_stream(
        Dataset(spark, folder), LatestQuotes, output, "latest_quotes"
    )


def stream_minute_bars(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate the tick feed into minute bars, updating them as late or corrected ticks arrive.

    A correction fully replaces the old price, including in the high and low. ``running_volume`` is
    the cumulative daily volume reported by the last tick of the minute.
    """
    return _run_summary_stream(
        Dataset(spark, folder), summaries.MinuteBars, output, "live_minute_bars"
    )


def stream_recording_spells(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Group the ticks of each series into continuous recording sessions to detect outages.

    A gap of more than five minutes ends a session. A late tick can extend a session or merge two.
    """
    return _run_summary_stream(
        Dataset(spark, folder), summaries.RecordingSpells, output, "recording_spells"
    )


def stream_gateway_health(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track hourly volume, missing tags, missing receipt times and latency per gateway.

    ``slow_rows`` were received more than a second after their event time. ``early_rows`` were
    received before it, which indicates clock skew. Rows with no gateway are grouped as 'unknown'.
    """
    return _run_summary_stream(
        Dataset(spark, folder), summaries.GatewayHealth, output, "gateway_health"
    )


def _run_feed_stream(
    data: Dataset, record: RecordType, output: str | None
) -> DataFrame:
    target = restored_table(data, record, output)
    checkpoint_path = f"{target.store.root}/checkpoints/{record.kind}_feed"
    recorder.record_feed(
        target, data.feed_stream(record), checkpoint_path
    ).awaitTermination()
    return target.rows()


def _run_journal_stream(
    data: Dataset, record: RecordType, output: str | None
) -> DataFrame:
    target = restored_table(data, record, output)
    checkpoint_path = f"{target.store.root}/checkpoints/{record.kind}_journal"
    feed = data.feed_stream(record)
    deletes = data.delete_stream(record)
    recorder.follow_journal(target, feed, deletes, checkpoint_path).awaitTermination()
    live_count, start, end = live_extent_aggs()
    deleted_count = count_if(~is_live()).alias("hidden_rows")
    by_series = target.rows().groupBy(record.series)
    return by_series.agg(live_count.alias("live_rows"), deleted_count, start, end)


def _run_summary_stream(
    data: Dataset,
    summary_cls: type[summaries.LiveSummary | LatestQuotes],
    output: str | None,
    name: str,
) -> DataFrame:
    table = summary_cls(
        data.spark, f"{resolve_output_folder(data.spark, output)}/{name}"
    )
    table.follow(data.feed_stream(TICKS)).awaitTermination()
    return table.rows()
