"""Serve batches of history requests in a single job.

A request has a unique ``request_id``, the series key columns, and inclusive ``start_time`` and
``end_time`` bounds. The bounds are wall-clock times ``utc_offset_minutes`` east of UTC, or in the
database time zone if the offset is null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, struct, when

from quotelake.functions.times import DAY, from_wall_clock
from quotelake.functions.values import is_live, all_not_null, zero_if_null
from quotelake.operators import ranges as range_join
from quotelake.operators.joins import skew_aware_join
from quotelake.operators.ordered import (
    last_before,
    max_before,
    sum_before,
    with_running_aggregates,
)
from quotelake.operators.overview import merged_extent_aggs, live_extent_aggs
from quotelake.operators.records import (
    first_per_key,
    live,
    get_load_columns,
    union_all,
    with_db_times,
)
from quotelake.operators.thinning import with_time_bucket
from quotelake.schema import RecordType
from quotelake.workspace import checkpoint, materialize_if_large


def with_utc_bounds(requests: DataFrame, zone: str) -> DataFrame:
    """Add ``start`` and ``end``, the bounds of each request in UTC."""
    offset = col("utc_offset_minutes")
    return requests.withColumns(
        {
            bound: from_wall_clock(f"{bound}_time", zone, offset)
            for bound in ("start", "end")
        }
    )


def get_valid_ranges(
    requests: DataFrame, record: RecordType, zone: str, *extra_cols: str
) -> DataFrame:
    """Return the requests that have a complete series key and valid time range, with UTC bounds."""
    valid_requests = with_utc_bounds(requests, zone).filter(_is_valid_request(record))
    return valid_requests.select(
        "request_id", *record.series, "start", "end", *extra_cols
    )


def serve(
    stored: DataFrame,
    requests: DataFrame,
    record: RecordType,
    zone: str,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Return the live rows in each request's range, with a 1-based ``position``, oldest first.

    ``labels`` must have at most one row per key. Its non-key columns are added to the result.
    """
    rows = with_db_times(live(stored).select(record.columns), record, zone)
    ranges = get_valid_ranges(requests, record, zone)
    matched = range_join.rows_in_ranges(rows, ranges, record.series, labels)
    label_cols = [] if labels is None else labels.drop(*record.key).columns
    return matched.select(
        "request_id", "datetime", "position", *get_load_columns(record), *label_cols
    )


def get_warm_up_rows(
    stored: DataFrame, requests: DataFrame, record: RecordType, zone: str, lookback: int
) -> DataFrame:
    """Return the last ``lookback`` live rows before each request's start, regardless of age."""
    starts = with_utc_bounds(requests, zone).filter(
        all_not_null([*record.series, "start_time"])
    )
    rows = live(stored).select(record.columns)
    matched = range_join.get_lookback_rows(rows, starts, record.series, lookback)
    rows_back = col("rows_back").cast("int").alias(f"{record.kind}s_back")
    return matched.select("request_id", "datetime", rows_back, *record.values)


def compute_request_coverage(
    stored: DataFrame, requests: DataFrame, record: RecordType, zone: str
) -> DataFrame:
    """Count the live and soft-deleted rows in each request's range and add a coverage ``status``.

    The counts are differences of running totals, which avoids joining requests to their rows.
    """
    ranges = get_valid_ranges(requests, record, zone)
    bounds = ranges.selectExpr(*record.series, "explode(array(start, end)) AS datetime")
    bucket_stats = materialize_if_large(
        with_time_bucket(stored, bounds, record.series, DAY)
        .groupBy(*record.series, "place")
        .agg(*live_extent_aggs(), count_if(~is_live()).alias("hidden_count"))
        .withColumnRenamed("place", "datetime")
    )
    running_aggs = {
        "live_rows": sum_before("row_count"),
        "hidden_rows": sum_before("hidden_count"),
    }
    totals = range_join.interleave_range_bounds(
        bucket_stats, ranges, record.series, **running_aggs
    )
    counts = (
        totals.filter(col("side") != range_join.ROW)
        .groupBy("request_id")
        .agg(
            *(
                (F.max(name) - F.min(name)).alias(name)
                for name in ("live_rows", "hidden_rows")
            )
        )
    )
    extents = bucket_stats.groupBy(record.series).agg(*merged_extent_aggs())
    status = (
        when(~_is_valid_request(record), "invalid")
        .when(isnull("row_count"), "unknown")
        .when(col("row_count") == 0, "deleted")
        .when(col("live_rows") == 0, "empty")
        .when(expr("start < start_datetime OR end > end_datetime"), "partial")
        .otherwise("covered")
    )
    return (
        skew_aware_join(with_utc_bounds(requests, zone), extents, record.series, "left")
        .join(counts, "request_id", "left")
        .select(
            "request_id",
            lit(record.kind).alias("kind"),
            status.alias("status"),
            zero_if_null("live_rows").alias("live_rows"),
            zero_if_null("hidden_rows").alias("hidden_rows"),
        )
    )


def compute_series_demand(
    stored: DataFrame, requests: DataFrame, record: RecordType, zone: str
) -> DataFrame:
    """Return the valid request count, earliest requested time and row counts of each live series.

    ``cold_rows`` counts the rows before that time, or all rows if the series is never requested.
    """
    request_stats = (
        get_valid_ranges(requests, record, zone)
        .groupBy(record.series)
        .agg(count("*").alias("request_count"), F.min("start").alias("earliest_start"))
    )
    return (
        skew_aware_join(live(stored), request_stats, record.series, "left")
        .groupBy(*record.labelled_series())
        .agg(
            zero_if_null(F.max("request_count")).alias("request_count"),
            F.max("earliest_start").alias("earliest_start"),
            count("*").alias("live_rows"),
            expr(
                "count_if(earliest_start IS NULL OR datetime < earliest_start) AS cold_rows"
            ),
        )
    )


def serve_as_of(
    stored: DataFrame,
    saves: DataFrame,
    deletes: DataFrame,
    requests: DataFrame,
    record: RecordType,
    zone: str,
) -> DataFrame:
    """Return each request's rows as of its ``after_seq``, ignoring later saves and deletes.

    Requests are joined to keys rather than versions. An as-of join looks up the effective version
    only for keys overwritten after the request. These steps need only keys and ``seq``; the value
    columns of the matched versions are joined once, at the end.
    """
    ranges = get_valid_ranges(requests, record, zone, "after_seq")
    ranges = _with_last_seen_delete(ranges, deletes, record)
    # Stored rows have a null ``seq``. Wrapped in a struct, it sorts first and works as a join key.
    version_key = [*record.key, "version"]
    rows = union_all([live(stored), saves]).withColumn("version", struct("seq"))
    rows = range_join.prefilter_by_ranges(
        rows.select(*version_key, *record.values), ranges, record.series
    )
    version_bounds = materialize_if_large(
        rows.groupBy(record.key).agg(
            F.max("version").alias("version"), F.min("version").alias("oldest")
        )
    )
    request_keys = checkpoint(
        range_join.rows_in_ranges(version_bounds, ranges, record.series)
        .filter("oldest.seq IS NULL OR oldest.seq <= after_seq")
        .select("request_id", *version_key, "after_seq", "deleted_through")
    )
    is_overwritten = expr("(version.seq > after_seq) IS TRUE")
    probes = (
        request_keys.filter(is_overwritten)
        .drop("version")
        .withColumnRenamed("after_seq", "seq")
    )
    revised_keys = version_bounds.filter("version != oldest").select(record.key)
    candidates = skew_aware_join(
        rows.select(version_key), revised_keys, record.key, "left_semi"
    )
    visible = union_all(
        [
            request_keys.filter(~is_overwritten),
            _join_version_as_of(probes, candidates, record),
        ]
    )
    visible = visible.filter("deleted_through IS NULL OR version.seq > deleted_through")
    return visible.join(
        first_per_key(rows, version_key, "version"), version_key
    ).select(
        "request_id",
        "datetime",
        col("version.seq").alias("version_seq"),
        *record.values,
    )


def _join_version_as_of(
    probes: DataFrame, versions: DataFrame, record: RecordType
) -> DataFrame:
    """As-of join each (request, key) pair to the ``version`` in effect at its ``seq``."""
    candidates = materialize_if_large(
        versions.distinct().withColumn("seq", col("version.seq"))
    )
    events = union_all([candidates, probes])
    order_by = ["seq", "request_id"]
    matched = with_running_aggregates(
        events, record.key, order_by, version=last_before("version")
    )
    return matched.filter("request_id IS NOT NULL")


def _with_last_seen_delete(
    ranges: DataFrame, deletes: DataFrame, record: RecordType
) -> DataFrame:
    """Add ``deleted_through``, the ``after_seq`` of the latest delete visible to each request."""
    delete_markers = deletes.filter(all_not_null(record.series)).selectExpr(
        *record.series, "after_seq", "after_seq AS deleted_through"
    )
    events = with_running_aggregates(
        union_all([ranges, delete_markers.distinct()]),
        record.series,
        ["after_seq", "request_id"],
        deleted_through=max_before("deleted_through"),
    )
    return materialize_if_large(events.filter("request_id IS NOT NULL"))


def _is_valid_request(record: RecordType) -> Column:
    return all_not_null([*record.series, "start_time", "end_time"]) & expr(
        "start <= end"
    )
