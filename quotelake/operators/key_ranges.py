"""Range-partition files that are already sorted by key, without a shuffle.

Each task scans all the files for one range of keys, and Parquet statistics skip the other pages.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

# Without this setting, Spark runs a union of single-partition DataFrames as one task.
SEPARATE_TASKS_CONF = {"spark.sql.unionOutputPartitioning": "false"}

_SAMPLES_PER_RANGE = 200


def split_into_key_ranges(
    df: DataFrame, key: list[str], num_ranges: int
) -> list[DataFrame]:
    """Split a scan into up to ``num_ranges`` key ranges of similar size, each a single partition.

    Every row falls in exactly one range, together with all other rows of its key. To process the
    ranges as one union, read ``df`` in a session configured with ``SEPARATE_TASKS_CONF``.
    """
    predicates = [
        lit(False),
        *(_cuts(df.select(key), num_ranges) if num_ranges > 1 else ()),
        lit(True),
    ]
    return [
        df.filter(~below_lower & below_upper).coalesce(1)
        for below_lower, below_upper in pairwise(predicates)
    ]


def _cuts(keys: DataFrame, num_ranges: int) -> list[Column]:
    """Return a ``key < boundary`` predicate for each sampled range boundary, in ascending order."""
    sample_size = num_ranges * _SAMPLES_PER_RANGE
    sampled_keys = keys.sample(sample_size / max(keys.count(), sample_size), seed=0)
    # Cast to binary so that timestamps and strings round-trip through Python unchanged.
    sampled_keys = sampled_keys.select(
        *(col(name).cast("string").cast("binary") for name in keys.columns)
    )
    order_by = [
        col(field.name).cast("string").cast(field.dataType) for field in keys.schema
    ]
    sample = sampled_keys.orderBy(order_by).limit(2 * sample_size).collect()
    boundaries = (
        sample[len(sample) * n // num_ranges] for n in range(1, num_ranges) if sample
    )
    return [_is_below_boundary(keys, boundary) for boundary in boundaries]


def _is_below_boundary(keys: DataFrame, boundary: tuple[bytes | None, ...]) -> Column:
    """Build ``key < boundary`` column by column to allow Parquet pushdown. Nulls sort first."""
    is_below = lit(False)
    for field, raw_value in reversed(list(zip(keys.schema, boundary, strict=True))):
        column = col(field.name)
        value = lit(raw_value).cast("string").cast(field.dataType)
        is_less = (
            lit(False) if raw_value is None else column.isNull() | (column < value)
        )
        is_below = is_less | (column.eqNullSafe(value) & is_below)
    return is_below
