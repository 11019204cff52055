"""Profile feeds with mergeable sketches, whose memory and shuffle size do not grow with row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    split,
    xxhash64,
)

from quotelake.functions.times import to_calendar_date, micros_between
from quotelake.functions.values import all_not_null
from quotelake.operators.records import drop_null_keys
from quotelake.schema import TICKS, RecordType

# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
_REGISTER_BITS = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# A frequent-items sketch of this size has a maximum error of about 0.02% of the row count.
_TRACKED_SERIES = 10_000

_QUANTILES = {"p50_micros": 0.5, "p95_micros": 0.95, "p99_micros": 0.99}


def estimate_feed_size(feed: DataFrame, record_type: RecordType) -> DataFrame:
    """Return the row count and approximate distinct series and key counts for each period."""

    def estimate_distinct_count(columns: list[str]) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), _REGISTER_BITS))

    return (
        drop_null_keys(feed, record_type)
        .groupBy(
            lit(record_type.kind).alias("kind"), record_type.period().alias("period")
        )
        .agg(
            count("*").alias("sent_rows"),
            estimate_distinct_count(record_type.series).alias("approx_series"),
            estimate_distinct_count(record_type.key).alias("approx_keys"),
        )
    )


def estimate_latency_quantiles(tick_feed: DataFrame) -> DataFrame:
    """Return approximate quantiles and the maximum of receive latency per exchange and UTC day."""
    latencies = (
        tick_feed.filter(all_not_null(["exchange", "datetime", "local_time"]))
        .select(
            "seq",
            "exchange",
            to_calendar_date("datetime").alias("utc_day"),
            micros_between("datetime", "local_time").alias("delay"),
        )
        .distinct()
    )
    daily_stats = latencies.groupBy("exchange", "utc_day").agg(
        count("*").alias("row_count"),
        percentile_approx("delay", list(_QUANTILES.values()), _QUANTILE_ACCURACY).alias(
            "at"
        ),
        F.max("delay").alias("max_micros"),
    )
    quantiles = (col("at")[index].alias(name) for index, name in enumerate(_QUANTILES))
    return daily_stats.select(
        "exchange", "utc_day", "row_count", *quantiles, "max_micros"
    )


def find_busiest_series(tick_feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all series that account for at least ``min_share`` of a UTC day's rows.

    The threshold is 25% below ``min_share``, a margin well above the sketch's error, so series
    slightly below ``min_share`` may also be returned.
    """
    threshold = 0.75 * min_share
    # The sketch takes one string per row. The length prefix prevents composite key collisions.
    series_key_sql = "concat(length(symbol), ':', symbol, exchange)"
    daily_stats = (
        drop_null_keys(tick_feed, TICKS)
        .groupBy(to_calendar_date("datetime").alias("utc_day"))
        .agg(
            count("*").alias("day_rows"),
            expr(
                f"approx_top_k({series_key_sql}, {int(2 / threshold)}, {_TRACKED_SERIES}) AS top"
            ),
        )
    )
    return (
        daily_stats.selectExpr(
            "utc_day", "day_rows", "inline(top) AS (series, approx_rows)"
        )
        .filter(col("approx_rows") >= col("day_rows") * threshold)
        .withColumn("parts", split("series", ":", 2))
        .selectExpr(
            "utc_day",
            "left(parts[1], int(parts[0])) AS symbol",
            "substr(parts[1], int(parts[0]) + 1) AS exchange",
            "approx_rows",
            "day_rows",
        )
    )
