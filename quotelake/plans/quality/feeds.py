"""Jobs that validate and profile feeds before they are saved."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.values import all_not_null
from quotelake.operators import feeds, journal, reconcile, sizing, validation
from quotelake.plans.outputs import for_bars_and_ticks
from quotelake.schema import BARS, TICKS, RecordType
from quotelake.sources.dataset import Dataset


def validate_save_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Report the null key columns of each save call and whether the call would be accepted.

    For a rejected call, ``MarketTable.save`` fails with an error and writes nothing.
    """
    data = Dataset(spark, folder)
    return for_bars_and_ticks(
        spark, lambda record: validation.validate_calls(data.feed(record), record)
    )


def require_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null-key rows that cause save rejections, with their gateway and partial key."""
    data = Dataset(spark, folder)

    def find_null_key_rows(record: RecordType) -> DataFrame:
        invalid_rows = data.feed(record).filter(~all_not_null(record.key))
        return invalid_rows.select(
            "seq", "batch_id", "gateway_name", *record.labelled_series(), "datetime"
        )

    return for_bars_and_ticks(spark, find_null_key_rows).distinct()


def reconcile_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the bar feed with stored bars, counting applied and pending keys per series.

    Use this to verify that the whole feed has been applied. A key is ``applied`` if its stored row,
    live or soft-deleted, matches the latest feed values. ``absent`` counts the pending keys that
    have no stored row.
    """
    data = Dataset(spark, folder)
    return reconcile.reconcile(data.stored(BARS), data.keyed_feed(BARS), BARS)


def reconcile_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the tick feed with stored ticks, counting applied and pending keys per series.

    See ``reconcile_bars`` for the output columns. The name and receipt time must also match.
    """
    data = Dataset(spark, folder)
    return reconcile.reconcile(data.stored(TICKS), data.keyed_feed(TICKS), TICKS)


def bar_save_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Preview which keys a bar feed upsert would insert, undelete, update or leave unchanged.

    This is a dry run for downstream consumers. As in a real save, calls with a null key are
    excluded. ``changed_measures`` counts the measures that would differ from the stored row.
    """
    data = Dataset(spark, folder)
    accepted_rows = validation.filter_accepted_rows(data.feed(BARS), BARS)
    changes = reconcile.preview_upsert(data.stored(BARS), accepted_rows, BARS)
    close_exprs = "old.close_price AS old_close", "new.close_price AS new_close"
    return changes.selectExpr("* EXCEPT (old, new)", *close_exprs)


def bar_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every revision of each bar with the ``seq`` range over which it was valid.

    Saves overwrite rows, so this is the only audit trail of corrections. Revisions start at 1.
    ``from_seq`` is null for the stored revision and ``to_seq`` is null for the current one.
    """
    data = Dataset(spark, folder)
    return journal.build_revision_history(
        data.stored(BARS), data.keyed_feed(BARS), BARS
    )


def tick_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find key collisions where distinct ticks share a timestamp, so a save would lose data.

    Some exchanges use second-precision timestamps. ``content_count`` is the number of distinct
    ticks by name and measures. A save would keep only the tick with ``winning_seq``.
    """
    return feeds.find_tick_key_collisions(Dataset(spark, folder).feed(TICKS))


def tick_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise how late ticks arrive per series and how many belong to an earlier day.

    A tick is late if one with a later event time arrived before it. Ticks from an earlier day write
    to an older partition, and the maximum lateness shows how long a consumer would have to wait.
    """
    return feeds.summarise_late_arrivals(Dataset(spark, folder).feed(TICKS), TICKS)


def compare_gateways(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often gateways that send the same bars agree, and which delivers first.

    This reads the feed because the store does not persist the gateway. For each key, gateways are
    compared on their latest values and earliest arrival.
    """
    return feeds.compute_gateway_agreement(Dataset(spark, folder).feed(BARS))


def approx_feed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct feed keys and series per partition (month for bars, day for ticks).

    This sizes a save in one pass, without shuffling keys. Estimates are within a few percent.
    """
    data = Dataset(spark, folder)
    return for_bars_and_ticks(
        spark, lambda record: sizing.estimate_feed_size(data.feed(record), record)
    )


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail latency of ticks per exchange and day.

    Latency is receipt time minus exchange time, and can be negative if a gateway's clock is
    behind. The count and maximum are exact; the quantiles are approximate.
    """
    return sizing.estimate_latency_quantiles(Dataset(spark, folder).feed(TICKS))


def approx_busiest_series(spark: SparkSession, folder: str) -> DataFrame:
    """Find the series that account for at least 1% of a day's tick feed, for capacity planning.

    ``approx_rows`` is an estimate and ``day_rows`` is exact. Series just below the 1% threshold may
    also be included.
    """
    return sizing.find_busiest_series(Dataset(spark, folder).feed(TICKS))
