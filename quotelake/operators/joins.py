"""Joins that handle skewed keys.

Sizes are measured before broadcasting, and each function has an exact fallback for larger inputs.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
)

from quotelake.functions.times import from_micros, to_micros
from quotelake.operators.records import join_on_key
from quotelake.operators.skew import SkewSlices
from quotelake.sizes import (
    get_broadcast_threshold,
    fits_broadcast,
    is_small,
    estimate_task_count,
    total_bytes,
)
from quotelake.workspace import checkpoint

# With more symbols than this, predicate pushdown would skip hardly any files.
_MAX_PUSHDOWN_SYMBOLS = 256


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` table that has few rows per key.

    A small lookup is broadcast. For a large one, only the entries for heavy keys are broadcast, so
    their rows avoid a shuffle, and the remaining rows use a shuffle join. If those entries are also
    too large, the heavy keys are salted. The ``on`` columns must have the same types on both sides,
    and ``how`` must be an inner join or any kind of left join.
    """
    if is_small(rows, lookup):
        return rows.join(lookup, on, how)
    lookup = checkpoint(lookup)
    if how in ("inner", "left_semi"):
        if (pushdown_filter := _build_pushdown_filter(lookup, on)) is not None:
            return rows.filter(pushdown_filter).join(broadcast(lookup), on, how)
    elif fits_broadcast(lookup):
        return rows.join(broadcast(lookup), on, how)
    skew_slices = SkewSlices(rows, on)
    if not skew_slices:
        return rows.join(lookup, on, how)
    is_heavy = skew_slices.is_heavy()
    heavy_lookup = lookup.filter(is_heavy)
    if fits_broadcast(heavy_lookup):
        joined = rows.filter(is_heavy).join(broadcast(heavy_lookup), on, how)
    else:
        joined = _salted_join(rows.filter(is_heavy), heavy_lookup, on, how)
    return joined.union(rows.filter(~is_heavy).join(lookup, on, how))


def anti_join_changes(
    rows: DataFrame, changes: DataFrame, key: list[str], time_col: str
) -> DataFrame:
    """Return the ``rows`` whose key is not in ``changes``, shuffling as few as possible.

    No rows are shuffled if the changed keys can be broadcast. Otherwise the shuffle is limited,
    where possible, to rows between the first and last change of their series.
    """
    if is_small(rows):
        return join_on_key(rows, changes, key, "left_anti")
    changed_keys = changes.select(key)
    if fits_broadcast(changed_keys):
        return rows.join(broadcast(changed_keys), key, "left_anti")
    if time_col in key:
        series = [name for name in key if name != time_col]
        time_ranges = changed_keys.groupBy(series).agg(
            F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
        )
        if fits_broadcast(time_ranges):
            in_range = col(time_col).between(col("_first"), col("_last"))
            join_ranges = partial(_broadcast_join, rows, time_ranges, series, in_range)
            unchanged_in_range = join_on_key(
                join_ranges("left_semi"), changed_keys, key, "left_anti"
            )
            return join_ranges("left_anti").unionByName(unchanged_in_range)
    return join_on_key(rows, changed_keys, key, "left_anti")


def split_by_changes(
    rows: DataFrame, changes: DataFrame, key: list[str], time_col: str
) -> tuple[DataFrame, DataFrame] | None:
    """Split ``rows`` into those between the first and last change of their series, and the rest.

    Broadcasts one time range per series, regardless of how many keys changed. Returns ``None`` if
    ``time_col`` is not part of the key, or if the ranges are too large to broadcast.
    """
    if time_col not in key:
        return None
    series = [name for name in key if name != time_col]
    time_ranges = changes.groupBy(series).agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    if not fits_broadcast(time_ranges := checkpoint(time_ranges)):
        return None
    in_range = col(time_col).between(col("_first"), col("_last"))
    join_ranges = partial(_broadcast_join, rows, time_ranges, series, in_range)
    return join_ranges("left_semi"), join_ranges("left_anti")


def prune_unmatched_rows(
    rows: DataFrame,
    wanted: DataFrame,
    on: list[str],
    condition: Column | None = None,
    span: Sequence[str] = (),
) -> DataFrame:
    """Drop rows that have no match in ``wanted`` to reduce a downstream shuffle.

    A match has equal ``on`` columns and satisfies ``condition``, which may bound ``datetime`` by
    the two columns named in ``span``. This is only an optimisation: all rows are kept if ``rows``
    is small, or if ``wanted`` is too large to broadcast.
    """
    if is_small(rows):
        return rows
    wanted = checkpoint(wanted.distinct())
    if (pushdown_filter := _build_pushdown_filter(wanted, on, span)) is None:
        return rows
    return _broadcast_join(
        rows.filter(pushdown_filter), wanted, on, condition, "left_semi"
    )


def _broadcast_join(
    rows: DataFrame,
    wanted: DataFrame,
    on: list[str],
    condition: Column | None,
    how: str,
) -> DataFrame:
    renamed = wanted.withColumnsRenamed({name: f"_wanted_{name}" for name in on})
    join_condition = expr(" AND ".join(f"{name} = _wanted_{name}" for name in on))
    if condition is not None:
        join_condition &= condition
    return rows.join(broadcast(renamed), join_condition, how)


def _salted_join(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Salt the join by input partition ID, which needs no source column and spreads duplicates too."""
    num_salts = estimate_task_count(rows)
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    salted = rows.withColumn("_salt", spark_partition_id() % num_salts)
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def _build_pushdown_filter(
    lookup: DataFrame, on: list[str], span: Sequence[str] = ()
) -> Column | None:
    """Return a filter implied by a join with ``lookup``, or ``None`` if it is too large to broadcast.

    Parquet can skip data for literal predicates but not for joins, and files are sorted by symbol
    and time. ``span`` names the columns holding the inclusive lower and upper time bounds.
    """
    bounds = [to_micros(agg_fn(name)) for agg_fn, name in zip((F.min, F.max), span)]
    symbol = col("symbol") if "symbol" in on else lit("")
    symbol_stats = (
        lookup.groupBy(symbol)
        .agg(total_bytes(lookup), *bounds)
        .take(_MAX_PUSHDOWN_SYMBOLS + 1)
    )
    if len(symbol_stats) > _MAX_PUSHDOWN_SYMBOLS:
        return lit(True) if fits_broadcast(lookup) else None
    if sum(row[1] for row in symbol_stats) > get_broadcast_threshold(
        lookup.sparkSession
    ):
        return None
    pushdown_filter = symbol.isin([row[0] for row in symbol_stats])
    if span and symbol_stats:
        start = min(row[2] for row in symbol_stats)
        end = max(row[3] for row in symbol_stats)
        pushdown_filter &= col("datetime").between(
            from_micros(lit(start)), from_micros(lit(end))
        )
    return pushdown_filter
