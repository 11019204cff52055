"""Linear regression of a bar's high-low range on the preceding ranges, fitted per bar interval."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, count, covar_pop, expr, lag, var_pop, when

from quotelake.functions.values import is_positive
from quotelake.operators.joins import skew_aware_join
from quotelake.operators.ordered import (
    count_after,
    count_before,
    assign_overlapping_blocks,
    with_running_aggregates,
)
from quotelake.schema import BARS

LOOKBACK = 5
# The most recent 1 / HOLDOUT_DIVISOR of the examples in each series is held out.
HOLDOUT_DIVISOR = 5

_BLOCK_ROWS = 4096
# Relative tolerance below which a variance or determinant is treated as floating-point noise.
_EPSILON = 1e-12


def examples(bars: DataFrame) -> DataFrame:
    """Build features and a ``held_out`` flag for each bar with at least ``LOOKBACK`` prior bars.

    The target ``actual_range`` is ``ln(high / low)``. ``x1`` is the previous range and ``x2`` is
    the mean of the previous ``LOOKBACK`` ranges.
    """
    ranges = (
        bars.filter(is_positive("low_price", "high_price"))
        .filter("low_price <= high_price")
        .selectExpr(*BARS.key, "ln(high_price / low_price) AS actual_range")
    )
    numbered = with_running_aggregates(
        ranges, BARS.series, ["datetime"], earlier=count_before(), later=count_after()
    )
    block_window = Window.partitionBy(*BARS.series, "block").orderBy("earlier")
    example_count = f"(earlier + later + 1 - {LOOKBACK})"
    return (
        assign_overlapping_blocks(numbered, "earlier", _BLOCK_ROWS, LOOKBACK)
        .withColumns(
            {
                "x1": lag("actual_range").over(block_window),
                "x2": avg("actual_range").over(block_window.rowsBetween(-LOOKBACK, -1)),
                "held_out": expr(f"later < {example_count} DIV {HOLDOUT_DIVISOR}"),
            }
        )
        .filter(f"NOT borrowed AND earlier >= {LOOKBACK}")
        .select(*BARS.key, "actual_range", "x1", "x2", "held_out")
    )


def fit(training: DataFrame) -> DataFrame:
    """Fit the least-squares ``intercept``, ``b1`` and ``b2`` per interval (null if not unique).

    A single aggregation computes the means and covariances for all intervals, and the two normal
    equations are then solved in closed form.
    """
    moments = training.groupBy("bar_interval").agg(
        count("*").alias("examples"),
        avg("x1").alias("mean_1"),
        avg("x2").alias("mean_2"),
        avg("actual_range").alias("mean_y"),
        var_pop("x1").alias("s11"),
        var_pop("x2").alias("s22"),
        covar_pop("x1", "x2").alias("s12"),
        covar_pop("x1", "actual_range").alias("s1y"),
        covar_pop("x2", "actual_range").alias("s2y"),
    )
    determinant = expr("s11 * s22 - s12 * s12")
    has_variance = expr(
        f"sqrt(s11) > {_EPSILON} * mean_1 AND sqrt(s22) > {_EPSILON} * mean_2"
    )
    is_full_rank = has_variance & (determinant > expr(f"{_EPSILON} * s11 * s22"))
    slopes = {
        "b1": when(is_full_rank, expr("s1y * s22 - s2y * s12") / determinant),
        "b2": when(is_full_rank, expr("s2y * s11 - s1y * s12") / determinant),
    }
    return moments.withColumns(slopes).selectExpr(
        "bar_interval",
        "examples",
        "mean_y - b1 * mean_1 - b2 * mean_2 AS intercept",
        "b1",
        "b2",
    )


def predict(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_range`` to examples. It is null for an interval without a unique fit."""
    return skew_aware_join(df, model, ["bar_interval"], "left").selectExpr(
        *df.columns, "intercept + b1 * x1 + b2 * x2 AS predicted_range"
    )
