"""Checks for flags, keys and measures. Writes do not validate values, so every reader must."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, col, expr, lit, pmod, when


def as_column(value: Column | str) -> Column:
    """Return a Column given either a Column or a column name."""
    return col(value) if isinstance(value, str) else value


def is_live() -> Column:
    """Check that a row is not soft-deleted. A null ``deleted`` flag counts as deleted."""
    return expr("deleted <=> false")


def all_not_null(names: Iterable[str]) -> Column:
    """Check that all named columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in names))


def is_finite(*names: str) -> Column:
    """Check that no named column is null, NaN or infinite. Spark orders NaN above infinity."""
    return expr(" AND ".join(f"abs({name}) < double('inf')" for name in names))


def is_positive(*names: str) -> Column:
    """Check that all named columns are finite and greater than zero."""
    return expr(
        " AND ".join(f"{name} > 0 AND {name} < double('inf')" for name in names)
    )


def is_quoted(name: str) -> Column:
    """Check for a finite, non-zero price. Feeds send 0 for missing prices; negatives are valid."""
    return expr(f"abs({name}) < double('inf') AND {name} != 0")


def finite_or_null(name: str) -> Column:
    """Replace non-finite values with null so that comparisons and sums ignore them."""
    return when(is_finite(name), col(name))


def price_or_null(name: str) -> Column:
    """Return the price if it is finite and non-zero, otherwise null."""
    return when(is_quoted(name), col(name))


def quantity_or_null(name: str) -> Column:
    """Return the quantity if it is finite and non-negative, otherwise null."""
    return expr(f"CASE WHEN {name} >= 0 AND {name} < double('inf') THEN {name} END")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def hash_columns(names: list[str]) -> Column:
    """Compute a 64-bit row hash, including null indicators because ``xxhash64`` skips nulls."""
    return expr(f"xxhash64({', '.join(f'{name}, isnull({name})' for name in names)})")


def floor_div(value: Column | str, divisor: int) -> Column:
    """Return ``value / divisor`` rounded down, exact for all 64-bit integers."""
    value = as_column(value)
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))
