"""Feed diagnostics that saving would erase: key collisions, late arrivals and gateway agreement.

Rows with the same ``seq`` are duplicates of a single delivery.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from quotelake.functions.times import to_calendar_date, micros_between
from quotelake.functions.values import all_not_null, zero_if_null
from quotelake.operators.joins import skew_aware_join
from quotelake.operators.ordered import max_before, with_running_aggregates
from quotelake.operators.records import drop_null_keys
from quotelake.schema import BARS, TICKS, RecordType
from quotelake.workspace import materialize_if_large


def find_tick_key_collisions(feed: DataFrame) -> DataFrame:
    """Return the keys shared by ticks with different contents. Saving keeps only the latest tick."""
    feed = drop_null_keys(feed, TICKS)
    duplicate_keys = (
        feed.groupBy(TICKS.key)
        .agg((F.min("seq") < F.max("seq")).alias("resent"))
        .filter("resent")
        .select(TICKS.key)
    )
    # The content struct is wide, so compare it only for the few keys delivered more than once.
    content = expr(f"struct(name, {', '.join(TICKS.measures)})")
    return (
        skew_aware_join(feed, duplicate_keys, TICKS.key, "left_semi")
        .groupBy(TICKS.key)
        .agg(
            count_distinct("seq").alias("row_count"),
            count_distinct(content).alias("content_count"),
            count_distinct("batch_id").alias("call_count"),
            F.max("seq").alias("winning_seq"),
            max_by("last_price", "seq").alias("winning_price"),
        )
        .filter("content_count > 1")
    )


def summarise_late_arrivals(feed: DataFrame, record: RecordType) -> DataFrame:
    """Return the number of out-of-order rows and the maximum lateness for each series."""
    arrivals = materialize_if_large(
        drop_null_keys(feed, record).select(*record.key, "seq").distinct()
    )
    is_late = expr("datetime < front")
    delay = when(is_late, micros_between("datetime", "front"))
    return (
        with_running_aggregates(
            arrivals, record.series, ["seq"], front=max_before("datetime")
        )
        .groupBy(record.series)
        .agg(
            count("*").alias("row_count"),
            count_if(is_late).alias("late_rows"),
            count_if(to_calendar_date("datetime") < to_calendar_date("front")).alias(
                "earlier_day_rows"
            ),
            zero_if_null(F.max(delay)).alias("max_late_micros"),
        )
    )


def compute_gateway_agreement(bar_feed: DataFrame) -> DataFrame:
    """For each exchange and gateway pair, count how often their bars match and which arrived first.

    Each key is reduced to an outcome: which gateways sent it, in what order, and which of them
    agreed. Outcomes have low cardinality, so they are counted before being exploded into pairs.
    """
    reports = (
        bar_feed.filter(all_not_null([*BARS.key, "gateway_name"]))
        .groupBy(*BARS.key, "gateway_name")
        .agg(
            F.min("seq").alias("arrival"),
            *(max_by(n, "seq").alias(n) for n in BARS.measures),
        )
    )
    report_struct = struct(
        "arrival",
        "gateway_name",
        struct(*BARS.measures).alias("bar"),
        struct("close_price").alias("close"),
    )

    def encode_report(report: Column, arrival_rank: Column) -> Column:
        return struct(
            report.gateway_name.alias("name"),
            arrival_rank.alias("place"),
            array_position("reports.bar", report.bar).alias("bar"),
            array_position("reports.close", report.close).alias("close"),
        )

    outcome_counts = (
        reports.groupBy(BARS.key)
        .agg(sort_array(collect_list(report_struct)).alias("reports"))
        .filter(size("reports") > 1)
        .groupBy(
            "exchange", sort_array(transform("reports", encode_report)).alias("outcome")
        )
        .agg(count("*").alias("keys"))
    )
    return (
        outcome_counts.selectExpr("*", "posexplode(outcome) AS (index, a)")
        .selectExpr("*", "explode(slice(outcome, index + 2, size(outcome))) AS b")
        .groupBy(
            "exchange",
            col("a.name").alias("gateway_a"),
            col("b.name").alias("gateway_b"),
        )
        .agg(
            expr("sum(keys) AS shared_keys"),
            expr("sum(if(a.bar = b.bar, keys, 0)) AS equal_keys"),
            expr("sum(if(a.close = b.close, keys, 0)) AS equal_closes"),
            expr("sum(if(a.place < b.place, keys, 0)) AS a_first"),
        )
    )
