"""Bucket and prune long histories before a shuffle, without changing job results.

Most jobs compare stored timestamps with a few reference times: request bounds, save times or bar
end times. A day or minute that contains no reference time can be treated as a single row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from quotelake.functions.times import to_calendar_date, floor_time
from quotelake.operators.joins import skew_aware_join
from quotelake.sizes import is_small


def with_time_bucket(
    df: DataFrame, reference_times: DataFrame, series: list[str], bucket_micros: int
) -> DataFrame:
    """Add ``place``, a grouping timestamp that preserves comparisons with ``reference_times``.

    A row is ``nearby`` if its time bucket contains a reference ``datetime`` for the same series.
    These rows keep their exact timestamp; all others use the start of their bucket.
    """
    bucket_start = floor_time("datetime", bucket_micros)
    reference_buckets = reference_times.select(
        *series, bucket_start.alias("place"), lit(True).alias("nearby")
    ).distinct()
    joined = skew_aware_join(
        df.withColumn("place", bucket_start),
        reference_buckets,
        [*series, "place"],
        "left",
    )
    return joined.withColumns(
        {"place": expr("if(nearby, datetime, place)"), "nearby": expr("nearby IS TRUE")}
    )


def prune_to_lookback_days(
    df: DataFrame, start_times: DataFrame, series: list[str], lookback_rows: int
) -> DataFrame:
    """Keep days that may contain any of a series' last ``lookback_rows`` rows before a ``start``."""
    if is_small(df):
        return df
    day_keys = [*series, "_day"]
    df = df.withColumn("_day", to_calendar_date("datetime"))
    daily_counts = (
        df.selectExpr(*day_keys, "false AS is_start")
        .union(start_times.select(*series, to_calendar_date("start"), lit(True)))
        .groupBy(day_keys)
        .agg(
            expr("count_if(NOT is_start) AS size"),
            expr("bool_or(is_start) AS has_start"),
        )
    )
    # Each series has one row per calendar day here, which bounds the window size.
    descending_window = Window.partitionBy(series).orderBy(desc("_day"))
    required_days = (
        daily_counts.withColumn("from_here", F.sum("size").over(descending_window))
        .withColumn(
            "from_start",
            expr("max(if(has_start, from_here, NULL))").over(descending_window),
        )
        .filter(expr("from_here - size - from_start") < lookback_rows)
    )
    return skew_aware_join(
        df, required_days.select(day_keys), day_keys, "left_semi"
    ).drop("_day")
