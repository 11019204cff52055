"""Jobs that serve load requests and report the impact of delete requests."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.times import DEFAULT_ZONE
from quotelake.functions.values import zero_if_null
from quotelake.operators import history, journal, overview, ranges, validation
from quotelake.operators.joins import skew_aware_join
from quotelake.plans.outputs import for_bars_and_ticks
from quotelake.schema import BARS, TICKS, RecordType
from quotelake.sources.dataset import Dataset


def load_bars(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return the live bars in each bar request's inclusive range, numbered oldest first.

    All requests are served in one pass. Bounds are local times at the request's UTC offset, or in
    ``zone`` if it has none. ``db_datetime`` is always in ``zone``. A request with a null tag or
    bound, an unknown series or a reversed range returns no rows.
    """
    data = Dataset(spark, folder)
    return history.serve(data.stored(BARS), data.loads(BARS), BARS, zone)


def load_ticks(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return the live ticks in each tick request's inclusive range, numbered oldest first.

    Requests are interpreted as in ``load_bars``. Each tick includes its full order book and its
    receipt time in both UTC and ``zone``.
    """
    data = Dataset(spark, folder)
    return history.serve(data.stored(TICKS), data.loads(TICKS), TICKS, zone)


def load_warmup_bars(
    spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE, depth: int = 30
) -> DataFrame:
    """Return the last ``depth`` live bars before each bar request's range, for strategy warm-up.

    Bars are strictly before ``start_time``, with no limit on their age. ``bars_back`` is 1 for the
    most recent bar.
    """
    data = Dataset(spark, folder)
    return history.get_warm_up_rows(
        data.stored(BARS), data.loads(BARS), BARS, zone, depth
    )


def load_bars_as_of(
    spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return point-in-time bars as of each request, for reproducible backtests.

    Saves and deletes up to the request's ``after_seq`` are applied; later corrections are ignored.
    ``version_seq`` identifies the source feed row, or is null for a bar from the stored snapshot.
    """
    return _serve_requests_as_of(Dataset(spark, folder), BARS, zone)


def load_ticks_as_of(
    spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return point-in-time ticks as of each request, for reproducible backtests."""
    return _serve_requests_as_of(Dataset(spark, folder), TICKS, zone)


def request_coverage(
    spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Report each load request's row count and why its result is empty or may be incomplete.

    ``status`` is the first that applies: 'invalid' for a null tag or bound or a reversed range,
    'unknown' for a series that was never stored, 'deleted' for a series with no live rows, 'empty'
    for a range with no live rows, 'partial' for a range that extends beyond the live rows,
    otherwise 'covered'.
    """
    data = Dataset(spark, folder)

    def compute_coverage(record: RecordType) -> DataFrame:
        return history.compute_request_coverage(
            data.stored(record), data.loads(record), record, zone
        )

    return for_bars_and_ticks(spark, compute_coverage)


def cold_history(
    spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Report how much of each series predates all requested ranges and could be archived."""
    data = Dataset(spark, folder)
    return for_bars_and_ticks(
        spark,
        lambda record: history.compute_series_demand(
            data.stored(record), data.loads(record), record, zone
        ),
    )


def bounds_to_utc(
    spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Convert the bounds of each load request to UTC."""
    requests = history.with_utc_bounds(
        Dataset(spark, folder).read("load_requests"), zone
    )
    return requests.selectExpr("request_id", "start AS start_utc", "end AS end_utc")


def filter_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return all stored bars, live or soft-deleted, whose series exactly matches a load request."""
    data = Dataset(spark, folder)
    requested_series = data.loads(BARS).select(BARS.series).distinct()
    return skew_aware_join(
        data.stored(BARS), requested_series, BARS.series, "left_semi"
    )


def filter_time_range(
    spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the timestamp and ``deleted`` flag of every stored bar in each request's range."""
    data = Dataset(spark, folder)
    requested_ranges = history.get_valid_ranges(data.loads(BARS), BARS, zone)
    matched_bars = ranges.rows_in_ranges(
        data.stored(BARS), requested_ranges, BARS.series
    )
    return matched_bars.select("request_id", "datetime", "deleted")


def count_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Count the live bars in the entire series of each bar load request (0 if there are none)."""
    return _count_live_rows(Dataset(spark, folder), BARS)


def count_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the live ticks in the entire series of each tick load request (0 if there are none)."""
    return _count_live_rows(Dataset(spark, folder), TICKS)


def count_series(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the delete requests, counting the live rows and partitions of each target series.

    ``periods`` is the number of partitions that the delete would write to. Unknown or already
    deleted series are listed with zero counts.
    """
    data = Dataset(spark, folder)
    return for_bars_and_ticks(
        spark,
        lambda record: overview.count_requested_rows(
            data.stored(record), data.deletes(record), record
        ),
    )


def journal_delete_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the live rows that each request soft-deleted, given the saves that preceded it.

    This audits the counts returned by deletes interleaved with saves. A key counts once per delete
    however often it was saved, and counts again for a later delete if it was re-saved in between.
    """
    data = Dataset(spark, folder)

    def count_deleted(record: RecordType) -> DataFrame:
        accepted_rows = validation.filter_accepted_rows(data.feed(record), record)
        return journal.count_deleted_keys(
            data.stored(record), accepted_rows, data.deletes(record), record
        )

    return for_bars_and_ticks(spark, count_deleted)


def _serve_requests_as_of(data: Dataset, record: RecordType, zone: str) -> DataFrame:
    accepted_rows = validation.filter_accepted_rows(data.feed(record), record)
    return history.serve_as_of(
        data.stored(record),
        accepted_rows,
        data.deletes(record),
        data.loads(record),
        record,
        zone,
    )


def _count_live_rows(data: Dataset, record: RecordType) -> DataFrame:
    extents = overview.compute_series_extents(data.stored(record), record)
    request_counts = skew_aware_join(data.loads(record), extents, record.series, "left")
    return request_counts.select(
        "request_id", zero_if_null("row_count").alias("row_count")
    )
