"""Replay an ordered journal of saves and deletes as one batch rather than call by call.

``saves`` are feed rows with non-null keys. A delete takes effect right after the saves whose
``seq`` is at most its ``after_seq``. Rows stored before the journal began have a null ``seq``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from quotelake.functions.times import DAY
from quotelake.functions.values import is_live, all_not_null, zero_if_null
from quotelake.operators.joins import skew_aware_join, prune_unmatched_rows
from quotelake.operators.ordered import (
    RunningAggregate,
    count_before,
    first_after,
    last_before,
    with_running_aggregates,
    with_running_aggregates_single_window,
)
from quotelake.operators.overview import sum_aggs
from quotelake.operators.records import mark_live, latest_per_key, live, union_all
from quotelake.operators.skew import SkewSlices
from quotelake.operators.thinning import with_time_bucket
from quotelake.schema import RecordType
from quotelake.workspace import checkpoint, materialize_if_large


def get_latest_deletes(deletes: DataFrame, record: RecordType) -> DataFrame:
    """Return the highest ``after_seq`` of each deleted series, which supersedes earlier deletes."""
    valid_deletes = deletes.filter(all_not_null(record.series))
    return valid_deletes.groupBy(record.series).agg(
        F.max("after_seq").alias("after_seq")
    )


def is_saved_before_delete() -> Column:
    """Return whether a live row was saved before the delete joined to it, if there is one."""
    return is_live() & expr(
        "after_seq IS NOT NULL AND (seq IS NULL OR seq <= after_seq)"
    )


def apply_deletes(
    df: DataFrame, latest_deletes: DataFrame, record: RecordType
) -> DataFrame:
    """Soft-delete live rows saved before their series' latest delete (see ``get_latest_deletes``)."""
    is_deleted = when(is_saved_before_delete(), True).otherwise(col("deleted"))
    return (
        skew_aware_join(df, latest_deletes, record.series, "left")
        .withColumn("deleted", is_deleted)
        .drop("after_seq")
    )


def replay_journal(
    stored: DataFrame, saves: DataFrame, deletes: DataFrame, record: RecordType
) -> DataFrame:
    """Apply the whole journal and return each key's latest values and final ``deleted`` flag."""
    latest_rows = latest_per_key(union_all([stored, mark_live(saves)]), record.key)
    flagged = apply_deletes(latest_rows, get_latest_deletes(deletes, record), record)
    return flagged.select(*record.columns, "deleted")


def count_deleted_keys(
    stored: DataFrame, saves: DataFrame, deletes: DataFrame, record: RecordType
) -> DataFrame:
    """Count the live keys that each delete request soft-deleted when it ran.

    A key that becomes live is removed by the next delete of its series, so each key is assigned to
    that delete and distinct keys are counted per delete. Stored rows on days without saves cannot
    have duplicates, so they are pre-aggregated into one count per series and day.
    """
    series = record.series
    valid_deletes = deletes.filter(all_not_null(series))
    bucketed = with_time_bucket(live(stored), saves, series, DAY).selectExpr(
        *series, "place AS datetime", "int(NOT nearby) AS quiet_rows"
    )
    live_key_counts = (
        prune_unmatched_rows(
            union_all([bucketed, saves.select(*record.key, "seq")]),
            valid_deletes.select(series),
            series,
        )
        .groupBy(*record.key, "seq")
        .agg(expr("greatest(sum(quiet_rows), 1) AS keys"))
    )
    events = union_all(
        [
            materialize_if_large(live_key_counts),
            valid_deletes.selectExpr(*series, "after_seq AS seq", "request_id"),
        ]
    )
    order_by = ["seq", "request_id", "datetime"]
    deleted_keys = (
        with_running_aggregates(
            events, series, order_by, hidden_by=first_after("request_id")
        )
        .filter("hidden_by IS NOT NULL")
        .selectExpr("hidden_by AS request_id", "datetime", "keys")
        .distinct()
    )
    return (
        union_all([deleted_keys, deletes.select("request_id")])
        .groupBy("request_id")
        .agg(
            lit(record.kind).alias("kind"),
            zero_if_null(F.sum("keys")).alias("deleted_count"),
        )
    )


def build_delete_results(
    deletes: DataFrame, deleted_rows: DataFrame, stored: DataFrame, record: RecordType
) -> DataFrame:
    """Build one result row per request for deletes that ran consecutively in ``request_id`` order.

    All ``deleted_rows`` of a series are attributed to its first request. ``flagged_rows`` and
    ``stored_rows`` describe the series in ``stored``, the table after the deletes.
    """
    series = record.series
    series_stats = (
        union_all(
            [
                deletes.select(*series, "request_id"),
                deleted_rows.selectExpr(*series, "1 AS hidden_rows"),
                stored.selectExpr(
                    *series, "int(deleted) AS flagged_rows", "1 AS stored_rows"
                ),
            ]
        )
        .groupBy(series)
        .agg(
            F.min("request_id").alias("first_request"),
            *sum_aggs("hidden_rows", "flagged_rows", "stored_rows"),
        )
        .filter("first_request IS NOT NULL")
    )
    return skew_aware_join(deletes, series_stats, series, "left").select(
        "request_id",
        expr("if(request_id = first_request, hidden_rows, 0) AS deleted_count"),
        zero_if_null("flagged_rows").alias("flagged_rows"),
        zero_if_null("stored_rows").alias("stored_rows"),
    )


def build_revision_history(
    stored: DataFrame, saves: DataFrame, record: RecordType
) -> DataFrame:
    """Return every revision of each key, valid from ``from_seq`` until ``to_seq`` (SCD Type 2).

    Saving unchanged values does not create a revision, but reverting to earlier values does.
    """
    # Stored rows on days without saves, nearly all of a large table, need no sorting.
    bucketed = with_time_bucket(live(stored), saves, record.series, DAY)
    unchanged = bucketed.filter("NOT nearby").selectExpr(
        *record.columns, "1L AS revision"
    )
    states = union_all([bucketed.filter("nearby"), saves]).select(
        *record.key, "seq", struct(*record.values).alias("state")
    )

    skew_slices = SkewSlices(saves, record.key)
    revisions = [
        _number_state_changes(
            states.filter(~skew_slices.is_heavy()), record.key, heavy=False
        )
    ]
    if skew_slices:
        heavy_states = states.filter(skew_slices.is_heavy()).dropDuplicates(
            [*record.key, "seq"]
        )
        revisions.append(_number_state_changes(heavy_states, record.key, heavy=True))
    return union_all([*revisions, unchanged])


def _number_state_changes(states: DataFrame, key: list[str], heavy: bool) -> DataFrame:
    """Number the states that differ from the previous one. Unless ``heavy``, both windows share a shuffle."""

    def aggregate_over_seq(df: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        if heavy:
            return with_running_aggregates(checkpoint(df), key, ["seq"], **aggs)
        return with_running_aggregates_single_window(df, key, ["seq"], **aggs)

    changes = aggregate_over_seq(states, previous=last_before("state")).filter(
        "NOT state <=> previous"
    )
    numbered = aggregate_over_seq(
        changes.drop("previous"), before=count_before(), to_seq=first_after("seq")
    )
    return numbered.selectExpr(
        *key, "before + 1 AS revision", "seq AS from_seq", "to_seq", "state.*"
    )
