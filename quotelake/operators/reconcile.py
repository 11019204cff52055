"""Read-only reconciliation of a feed against stored data.

All comparisons are null-safe: null equals null, NaN equals NaN, and null differs from NaN.
Every ``feed`` passed to this module must have non-null keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, isnull, when

from quotelake.functions.times import to_calendar_date
from quotelake.functions.values import hash_columns
from quotelake.operators.joins import prune_unmatched_rows
from quotelake.operators.records import join_latest_with_stored
from quotelake.schema import RecordType


def prune_stored_by_feed(
    stored: DataFrame, feed: DataFrame, record_type: RecordType
) -> DataFrame:
    """Return the stored rows that could match a key in ``feed``, usually a small subset."""
    day = to_calendar_date("datetime")
    feed_days = feed.select(*record_type.series, day.alias("_day"))
    return prune_unmatched_rows(
        stored.withColumn("_day", day), feed_days, feed_days.columns
    ).drop("_day")


def reconcile(
    stored: DataFrame, feed: DataFrame, record_type: RecordType, order_by: str = "seq"
) -> DataFrame:
    """Count, per series, the feed keys stored with their latest values, ignoring the deleted flag.

    Rows are compared using ``hash_columns`` to avoid shuffling the measure columns.
    """
    is_pending = expr("NOT new <=> old")
    return (
        _align_feed_with_stored(
            stored, feed, record_type, order_by, hash_columns(record_type.values)
        )
        .groupBy(record_type.series)
        .agg(
            count("*").alias("submitted"),
            count_if(~is_pending).alias("applied"),
            count_if(is_pending).alias("pending"),
            count_if(isnull("old")).alias("absent"),
            F.min(when(is_pending, col("datetime"))).alias("oldest_pending"),
        )
    )


def preview_upsert(
    stored: DataFrame, feed: DataFrame, record_type: RecordType
) -> DataFrame:
    """Return the change an upsert would make for each feed key, with ``old`` and ``new`` values."""
    change_type = (
        when(isnull("old"), "insert")
        .when(expr("deleted IS NOT FALSE"), "revive")
        .when(expr("new <=> old"), "unchanged")
        .otherwise("update")
    )
    changed_count_sql = " + ".join(
        f"int(NOT new.{name} <=> old.{name})" for name in record_type.measures
    )
    value_expr = expr(f"struct({', '.join(record_type.values)})")
    return _align_feed_with_stored(stored, feed, record_type, "seq", value_expr).select(
        *record_type.key,
        "seq",
        change_type.alias("change_type"),
        when(isnotnull("old"), expr(changed_count_sql)).alias("changed_measures"),
        "old",
        "new",
    )


def _align_feed_with_stored(
    stored: DataFrame,
    feed: DataFrame,
    record_type: RecordType,
    order_by: str,
    value_expr: Column,
) -> DataFrame:
    incoming = feed.select(*record_type.key, order_by, value_expr.alias("new"))
    existing = prune_stored_by_feed(stored, feed, record_type).select(
        *record_type.key, "deleted", value_expr.alias("old")
    )
    return join_latest_with_stored(incoming, existing, record_type.key, order_by)
