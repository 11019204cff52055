"""Detect and split skewed series, keys or calls that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    get,
    lit,
    size,
    sort_array,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from quotelake.sizes import is_small, slice_rows, estimate_task_count
from quotelake.workspace import checkpoint

_SLICES_PER_TASK = 8
_MIN_SPLIT_POINTS = 2
_MAX_SLICES = 1 << 16
_SAMPLES_PER_SLICE = 16
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class SkewSlices:
    """Range-partition the skewed groups of a DataFrame by ``order`` into similarly sized slices.

    A group is skewed (heavy) if it alone would take up a large share of a task. Groups and split
    points come from a sample sized by task count rather than data volume. They are then embedded
    as literals, so slice assignment is deterministic across task retries. Rows that tie in
    ``order`` share a slice. The instance is falsy if no group is skewed.
    """

    def __init__(
        self, df: DataFrame, group_keys: Sequence[str], order: Sequence[str] = ()
    ):
        self._group_hash = f"xxhash64({', '.join(group_keys)})"
        self._order = list(order)
        self._points = df.selectExpr(f"{self._point(*order)} AS point")
        self._cuts = {} if is_small(df) else self._find_cuts()

    def __bool__(self) -> bool:
        return bool(self._cuts)

    def is_heavy(self) -> Column:
        """Build a predicate that matches rows in skewed groups."""
        if not self:
            return lit(False)
        return F.expr(
            f"{self._group_hash} IN ({', '.join(f'{group_hash}L' for group_hash in self._cuts)})"
        )

    def assign(self, df: DataFrame, output_column: str, *order_exprs: str) -> DataFrame:
        """Add each row's slice ID as ``output_column``, looked up by ``order_exprs`` if given.

        IDs increase with the sort order within a skewed group. All other groups get slice 0.
        """
        split_points = [
            split_point
            for group_hash in sorted(self._cuts)
            for split_point in self._cuts[group_hash]
        ]
        pivots_schema = ArrayType(self._points.schema["point"].dataType)
        sort_key = when(
            self.is_heavy(), F.expr(self._point(*(order_exprs or self._order)))
        )
        df = df.withColumns({"_point": sort_key, output_column: lit(0)})
        # Binary search: each step resolves one bit of the slice ID using that level's pivots.
        for bit in reversed(range(len(split_points).bit_length())):
            pivots_json = lit(f"[{','.join(split_points[(1 << bit) - 1 :: 2 << bit])}]")
            pivot = get(
                from_json(pivots_json, pivots_schema, _MICROSECOND_TIMESTAMP_OPTIONS),
                output_column,
            )
            bit_value = when(pivot <= col("_point"), 1).otherwise(0)
            df = df.withColumn(
                output_column, F.expr(f"2 * {output_column}") + bit_value
            )
        return df.drop("_point")

    def _point(self, *order_exprs: str) -> str:
        fields = [
            f"{expr} AS {name}"
            for expr, name in zip(order_exprs, self._order, strict=True)
        ]
        return f"struct({', '.join([f'{self._group_hash} AS group_hash', *fields])})"

    def _find_cuts(self) -> dict[int, list[str]]:
        """Return sorted JSON split points per skewed group, at most ``2 * _MAX_SLICES`` in total."""
        spark = self._points.sparkSession
        stride = min(_SAMPLES_PER_SLICE, slice_rows(spark))
        # Sample enough for the smallest slice size, so downsampling needs no second scan.
        initial_sample = checkpoint(
            self._points.sample(stride / slice_rows(spark), seed=0)
        )
        initial_size = initial_sample.count()
        if initial_size <= _MIN_SPLIT_POINTS * stride:
            return {}
        target_size = stride * min(
            _SLICES_PER_TASK * estimate_task_count(self._points), _MAX_SLICES
        )
        sample = initial_sample.sample(
            min(1.0, target_size / initial_size), seed=1
        ).limit(2 * target_size)
        sorted_points = sort_array(collect_list("point"))
        split_points = F.filter(
            sorted_points, lambda _, index: (index > 0) & (index % stride == 0)
        )
        split_points_json = transform(
            split_points, lambda point: to_json(point, _MICROSECOND_TIMESTAMP_OPTIONS)
        )
        groups = sample.groupBy("point.group_hash").agg(split_points_json.alias("cuts"))
        return dict(groups.filter(size("cuts") >= _MIN_SPLIT_POINTS).collect())
