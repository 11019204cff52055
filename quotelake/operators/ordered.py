"""Skew-aware running aggregates, moving windows and row numbering.

A window partitioned by series sends the whole series to one task. To avoid that, a skewed series is
split into slices: each runs its own window, and a small table of slice totals carries values across.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    from_json,
    get,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    when,
)

from quotelake.functions.values import as_column, zero_if_null, floor_div
from quotelake.operators.skew import SkewSlices
from quotelake.workspace import checkpoint

# monotonically_increasing_id stores the row number within a partition in this many low bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the rows preceding or following the current row."""

    how: Literal["sum", "max", "nearest"]
    value: Column | str
    after: bool = False

    def over(
        self, name: str, group_cols: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Return the window expression for the running aggregate of column ``name``."""
        # Unbounded following frames take quadratic time, so "after" reverses the sort order.
        window = (
            Window.partitionBy(*group_cols)
            .orderBy(*(map(desc, order) if self.after else order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        if self.how == "sum":
            return zero_if_null(F.sum(name).over(window))
        return (
            F.max(name) if self.how == "max" else last(name, ignorenulls=True)
        ).over(window)

    def total(self, name: str, order: Sequence[str]) -> Column:
        """Return the partial aggregate for an entire slice."""
        if self.how == "nearest":
            sort_key = when(col(name).isNotNull(), struct(*order))
            return min_by(name, sort_key) if self.after else max_by(name, sort_key)
        return F.sum(name) if self.how == "sum" else F.max(name)

    def merge(self, local_col: str, carry_col: str) -> Column:
        """Combine the slice-local value with the value carried over from other slices."""
        if self.how == "sum":
            return col(local_col) + zero_if_null(carry_col)
        return (
            greatest(local_col, carry_col)
            if self.how == "max"
            else coalesce(local_col, carry_col)
        )


def count_before(condition: Column | None = None) -> RunningAggregate:
    """Count the preceding rows, optionally only those that match ``condition``."""
    return RunningAggregate(
        "sum", lit(1) if condition is None else condition.cast("int")
    )


def count_after(condition: Column | None = None) -> RunningAggregate:
    """Count the following rows, optionally only those that match ``condition``."""
    return RunningAggregate("sum", count_before(condition).value, after=True)


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over all preceding rows, defaulting to 0."""
    return RunningAggregate("sum", value)


def max_before(value: Column | str) -> RunningAggregate:
    """Take the maximum of ``value`` over all preceding rows."""
    return RunningAggregate("max", value)


def max_after(value: Column | str) -> RunningAggregate:
    """Take the maximum of ``value`` over all following rows."""
    return RunningAggregate("max", value, after=True)


def last_before(value: Column | str) -> RunningAggregate:
    """Take the last non-null ``value`` over all preceding rows."""
    return RunningAggregate("nearest", value)


def first_after(value: Column | str) -> RunningAggregate:
    """Take the first non-null ``value`` over all following rows."""
    return RunningAggregate("nearest", value, after=True)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group, ordered by ``order``. Group columns must not be null.

    For an as-of join, union both sides and apply ``last_before``. ``df`` is scanned more than once,
    a few columns at a time, so checkpoint it first if it is expensive to compute.
    """
    slices = SkewSlices(df, group_cols, order)
    if not slices:
        return with_running_aggregates_single_window(df, group_cols, order, **columns)

    slice_keys = ["_slice", *group_cols]
    df = slices.assign(df, "_slice")
    local_df = with_running_aggregates_single_window(df, slice_keys, order, **columns)
    carry_cols = {name: f"_beyond_{name}" for name in columns}
    carry_df = (
        _with_aggregate_inputs(df.filter(slices.is_heavy()), columns)
        .groupBy(*slice_keys)
        .agg(*(agg.total(name, order).alias(name) for name, agg in columns.items()))
        .select(
            *slice_keys,
            *(
                columns[n].over(n, group_cols, ["_slice"]).alias(carry_cols[n])
                for n in columns
            ),
        )
    )
    # The window has already partitioned the rows by slice, so this join does not reshuffle them.
    return (
        local_df.join(carry_df, slice_keys, "left")
        .withColumns(
            {name: agg.merge(name, carry_cols[name]) for name, agg in columns.items()}
        )
        .drop("_slice", *carry_cols.values())
    )


def with_running_aggregates_single_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Like ``with_running_aggregates``, but with one plain window, for groups known to be small."""
    window_exprs = {
        name: agg.over(name, group_cols, order) for name, agg in columns.items()
    }
    return _with_aggregate_inputs(df, columns).withColumns(window_exprs)


def _with_aggregate_inputs(
    df: DataFrame, columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    return df.withColumns({name: as_column(agg.value) for name, agg in columns.items()})


def assign_overlapping_blocks(
    df: DataFrame, index_col: str, block_size: int, overlap: int
) -> DataFrame:
    """Assign each zero-indexed row to a ``block`` of ``block_size`` rows, for moving windows.

    Each block also gets copies of the preceding ``overlap`` rows, flagged as ``borrowed``, so a
    window partitioned by block can look back that far. Drop the copies afterwards.
    """
    primary_block = floor_div(index_col, block_size)
    last_block = floor_div(col(index_col) + overlap, block_size)
    exploded = df.withColumn("block", explode(sequence(primary_block, last_block)))
    return exploded.withColumn("borrowed", col("block") != primary_block)


def with_global_row_number(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort all rows by ``order``, which must have no ties, and add a 1-based ``position``.

    Each range partition numbers its own rows; only the partition sizes are collected to the driver.
    """
    sorted_df = df.orderBy(*order)
    indexed_df = checkpoint(
        sorted_df.withColumn("position", monotonically_increasing_id())
    )
    partition_id = shiftright("position", _ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = get(from_json(lit(str(list(offsets))), "array<bigint>"), partition_id)
    return indexed_df.withColumn(
        "position", offset + col("position") % (1 << _ROW_BITS)
    )
