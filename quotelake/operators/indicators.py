"""Returns, moving averages, volatility and drawdown over the whole history of each bar series."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    log,
    sequence,
    stddev_samp,
    when,
)

from quotelake.functions.values import is_positive, zero_if_null, floor_div
from quotelake.operators.ordered import (
    count_before,
    assign_overlapping_blocks,
    last_before,
    max_before,
    with_running_aggregates,
)
from quotelake.schema import BARS
from quotelake.workspace import checkpoint

# Block length in spans. Keeps the EMA weights in a block within a factor of about e^100.
_SPANS_PER_BLOCK = 50


def with_indicators(bars: DataFrame, span: int = 20) -> DataFrame:
    """Compute ``span``-bar indicators for every bar with a positive close, without look-ahead.

    The exponential moving average (EMA) is a decayed sum of all closes so far. Each block of bars
    computes a partial sum in a window and adds the decayed totals of earlier blocks. This matches
    the bar-by-bar recurrence without processing a whole series in a single task.
    """
    if span < 2:
        raise ValueError("span must be at least 2")
    series = BARS.series
    block_size = span * _SPANS_PER_BLOCK
    alpha = 2 / (span + 1)
    decay = 1 - alpha

    close = col("close_price")
    bar_index = col("number")
    decay_to_block_end = F.pow(lit(decay), block_size - 1 - bar_index % block_size)
    closes = with_running_aggregates(
        bars.filter(is_positive("close_price")).select(*BARS.key, close),
        series,
        ["datetime"],
        number=count_before(),
        previous=last_before(close),
        peak=max_before(close),
    ).withColumns(
        {
            "log_return": log(close / col("previous")),
            "drawdown": 1 - close / greatest(close, "peak"),
            "term": when(bar_index == 0, close).otherwise(close * alpha)
            * decay_to_block_end,
        }
    )
    closes = checkpoint(closes.drop("previous", "peak"))

    block_window = Window.partitionBy(*series, "block").orderBy("number")
    rolling_window = block_window.rowsBetween(1 - span, 0)
    cumulative_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    mean = when(bar_index >= span - 1, avg(close).over(rolling_window))
    volatility = when(bar_index >= span, stddev_samp("log_return").over(rolling_window))
    partial_sum = F.sum(when(~col("borrowed"), col("term"))).over(cumulative_window)
    return (
        assign_overlapping_blocks(closes, "number", block_size, overlap=span - 1)
        .withColumns({"mean": mean, "volatility": volatility, "own": partial_sum})
        .filter("NOT borrowed")
        .join(
            _compute_ema_carryover(closes, block_size, decay),
            [*series, "block"],
            "left",
        )
        .select(
            *BARS.key,
            close,
            "log_return",
            col("mean").alias(f"mean_{span}"),
            col("volatility").alias(f"volatility_{span}"),
            ((col("own") + zero_if_null("inherited")) / decay_to_block_end).alias(
                f"ema_{span}"
            ),
            "drawdown",
        )
    )


def _compute_ema_carryover(
    closes: DataFrame, block_size: int, decay: float
) -> DataFrame:
    """Compute the contribution of earlier blocks to the EMA at the end of each block.

    A block's total is carried forward until its decay factor underflows a double.
    """
    block_decay = decay**block_size
    max_distance = math.ceil(math.log(math.ulp(0.0), block_decay))
    return (
        closes.groupBy(*BARS.series, floor_div("number", block_size).alias("source"))
        .agg(F.sum("term").alias("total"), count("*").alias("length"))
        .filter(col("length") == block_size)
        .withColumn("distance", explode(sequence(lit(1), lit(max_distance))))
        .groupBy(*BARS.series, expr("source + distance AS block"))
        .agg(
            F.sum(col("total") * F.pow(lit(block_decay), "distance")).alias("inherited")
        )
    )
