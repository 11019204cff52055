"""Merge-on-read: resolve the latest version of each key across batches."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, lead, xxhash64

from quotelake.functions.values import all_not_null
from quotelake.operators.joins import (
    skew_aware_join,
    prune_unmatched_rows,
    split_by_changes,
    anti_join_changes,
)
from quotelake.operators.records import latest_per_key
from quotelake.sizes import fits_broadcast, is_small
from quotelake.workspace import checkpoint, passing_table


def get_latest_versions(
    base: DataFrame,
    changes: DataFrame,
    key: list[str],
    time_column: str,
    read_once: bool = False,
) -> DataFrame:
    """Return the row with the highest ``batch`` for each key. Keys must be unique within a batch.

    Large ``changes`` are compared once up front, using only their keys. The result is a scan that
    skips overwritten rows, so a job can read it repeatedly without repeating the merge.
    This takes several passes, which is not worthwhile with ``read_once``. In that case the
    changes and potentially affected base rows are merged lazily, in a single shuffle.
    """
    if not is_small(changes):
        if read_once and (split := split_by_changes(base, changes, key, time_column)):
            candidate_rows, unaffected_rows = split
            return unaffected_rows.unionByName(
                _keep_latest_per_key(candidate_rows.unionByName(changes), key)
            )
        with passing_table(
            _find_overwritten_keys(base, changes, key, time_column)
        ) as overwritten:
            # Null keys never match in a join, so those rows could not be excluded this way.
            if overwritten.filter(~all_not_null(key)).isEmpty():
                return _exclude_overwritten(
                    base.unionByName(changes), overwritten, time_column
                )
    return anti_join_changes(base, changes, key, time_column).unionByName(
        latest_per_key(changes, key, "batch")
    )


def _partition_by_key(
    versions: DataFrame, key: list[str]
) -> tuple[DataFrame, WindowSpec]:
    """Repartition ``versions`` by key and return the result with a per-key window spec."""
    # The hash speeds up the sort. Adding it after the shuffle avoids increasing shuffle size.
    partitioned = versions.repartition(*key).withColumn("_hash", xxhash64(*key))
    return partitioned, Window.partitionBy("_hash", *key)


def _keep_latest_per_key(versions: DataFrame, key: list[str]) -> DataFrame:
    """Keep the rows from the latest batch for each key."""
    versions, key_window = _partition_by_key(versions, key)
    rank = F.rank().over(key_window.orderBy(desc("batch")))
    return versions.withColumn("_rank", rank).filter("_rank = 1").drop("_hash", "_rank")


def _find_overwritten_keys(
    base: DataFrame, changes: DataFrame, key: list[str], time_column: str
) -> DataFrame:
    """Return the key and ``batch`` of every row overwritten by a later batch."""
    base, changes = (df.select(*key, "batch") for df in (base, changes))
    if fits_broadcast(changed_keys := changes.select(key)):
        base = base.join(broadcast(changed_keys), key, "left_semi")
    elif time_column in key:
        series = [name for name in key if name != time_column]
        time_ranges = changed_keys.groupBy(series).agg(
            F.min(time_column).alias("_first"), F.max(time_column).alias("_last")
        )
        base = prune_unmatched_rows(
            base, time_ranges, series, expr(f"{time_column} BETWEEN _first AND _last")
        )
    versions, key_window = _partition_by_key(base.unionByName(changes), key)
    next_batch = lead("batch").over(key_window.orderBy("batch"))
    return (
        versions.withColumn("_next", next_batch)
        .filter("_next IS NOT NULL")
        .select(*key, "batch")
    )


def _exclude_overwritten(
    df: DataFrame, overwritten: DataFrame, time_column: str
) -> DataFrame:
    """Remove the row versions listed in ``overwritten`` from ``df``.

    If all of a series' rows in a batch are overwritten, e.g. by a delete, one entry excludes them.
    Only partial overwrites are listed by key, so both exclusion lists can usually be broadcast.
    """
    version_keys = overwritten.columns
    group_keys = [name for name in version_keys if name != time_column]
    total_counts, overwritten_counts = (
        source.groupBy(group_keys).agg(expr("count(*) _n"))
        for source in (df, overwritten)
    )
    full_overwrites = checkpoint(
        overwritten_counts.join(total_counts, [*group_keys, "_n"], "left_semi").select(
            group_keys
        )
    )
    partial_overwrites = checkpoint(
        skew_aware_join(overwritten, full_overwrites, group_keys, "left_anti")
    )
    return anti_join_changes(
        skew_aware_join(df, full_overwrites, group_keys, "left_anti"),
        partial_overwrites,
        version_keys,
        time_column,
    )
