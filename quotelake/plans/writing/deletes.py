"""Jobs that soft-delete series and apply subsequent saves to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.operators import journal, overview, records, validation
from quotelake.plans.outputs import open_store, restored_table
from quotelake.schema import BARS, TICKS, RecordType
from quotelake.sources.dataset import Dataset
from quotelake.workspace import run_concurrently

HISTORY_GATEWAYS = ("HIST1", "HIST2")


def delete_bars(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Soft-delete the requested bar series and return the number of bars deleted per request.

    Requests apply in ``request_id`` order, so a duplicate is a no-op. No rows are physically
    removed, and all flags are set in one write. ``flagged_rows`` and ``stored_rows`` describe the
    series after the delete. An unknown series or a null tag yields zero counts.
    """
    return _apply_delete_requests(Dataset(spark, folder), BARS, output)


def delete_ticks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Soft-delete the requested tick series and return the number of ticks deleted per request.

    See ``delete_bars`` for the semantics and output columns.
    """
    return _apply_delete_requests(Dataset(spark, folder), TICKS, output)


def revive_on_resave(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Soft-delete the requested bar series, save the feed and report which bars were undeleted."""
    data = Dataset(spark, folder)
    bars = restored_table(data, BARS, output)
    deleted_keys = bars.delete_all(data.deletes(BARS)).select(BARS.key)
    bars.save_calls(data.feed(BARS))
    return deleted_keys.join(bars.rows(), BARS.key).selectExpr(
        *BARS.key, "NOT deleted AS revived"
    )


def replay_bar_journal(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild the bar table from its snapshot by replaying subsequent saves and deletes.

    Use this to recover a lost table. Only keys saved after the last delete of their series end up
    live; the rest remain soft-deleted with their latest values. Calls with a null key are skipped
    and recorded in ``rejected_bar_calls``.
    """
    return _replay_journal(Dataset(spark, folder), BARS, output)


def replay_tick_journal(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild the tick table from its snapshot by replaying subsequent saves and deletes.

    Behaves like ``replay_bar_journal``, with rejected calls recorded in ``rejected_tick_calls``.
    """
    return _replay_journal(Dataset(spark, folder), TICKS, output)


def replace_bar_series(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    gateways: tuple[str, ...] = HISTORY_GATEWAYS,
) -> DataFrame:
    """Replace each series sent by ``gateways`` and count the bars that remain soft-deleted.

    A new download supersedes the entire stored series, including timestamps missing from the
    download. Per series, ``deleted_count`` is the number of previously live bars, split into those
    re-saved (``revived``) and those left deleted (``still_hidden``). The extent columns describe
    the new live bars.
    """
    data = Dataset(spark, folder)
    bars = restored_table(data, BARS, output)
    downloaded_bars = data.keyed_feed(BARS).filter(col("gateway_name").isin(*gateways))
    replaced_bars, still_deleted_bars = bars.replace(downloaded_bars, order_by="seq")
    summary_inputs = [
        downloaded_bars.selectExpr(*BARS.series, "1 AS downloaded"),
        replaced_bars.selectExpr(*BARS.series, "1 AS deleted_count"),
        still_deleted_bars.selectExpr(*BARS.series, "1 AS still_hidden"),
        bars.live().select(BARS.key),
    ]
    return (
        records.union_all(summary_inputs)
        .groupBy(BARS.series)
        .agg(
            *overview.sum_aggs("downloaded", "deleted_count", "still_hidden"),
            *overview.extent_aggs(),
        )
        .filter("downloaded > 0")
        .selectExpr(
            *BARS.series,
            "deleted_count",
            "deleted_count - still_hidden AS revived",
            "still_hidden",
            *overview.EXTENT_TYPES,
        )
    )


def _apply_delete_requests(
    data: Dataset, record: RecordType, output: str | None
) -> DataFrame:
    target = restored_table(data, record, output)
    deletes = data.deletes(record)
    deleted_rows = target.delete_all(deletes)
    return journal.build_delete_results(deletes, deleted_rows, target.rows(), record)


def _replay_journal(data: Dataset, record: RecordType, output: str | None) -> DataFrame:
    target = open_store(data.spark, output).of(record)
    feed = data.feed(record)

    def rebuild_table() -> None:
        accepted_rows = validation.filter_accepted_rows(feed, record)
        target.restore(
            journal.replay_journal(
                data.stored(record), accepted_rows, data.deletes(record), record
            )
        )

    run_concurrently(data.spark, rebuild_table, lambda: target.report_rejected(feed))
    return target.rows().drop("period")
