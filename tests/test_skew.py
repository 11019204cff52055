"""Test that slicing skewed groups distributes rows evenly without changing results."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, spark_partition_id

from quotelake.operators import ordered, ranges
from quotelake.operators.joins import skew_aware_join
from quotelake.operators.skew import SkewSlices
from quotelake.sizes import BROADCAST_BYTES_SETTING
from tests.support import (
    assert_same_rows,
    forced_slicing_settings,
    make_df,
    collect_rows,
    settings,
)


def test_skewed_group_is_split_into_ordered_slices(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS name", "id * id AS at"
    )
    with settings(spark, forced_slicing_settings(1000)):
        slices = SkewSlices(df, ["name"], ["at"])
    grouped = slices.assign(df, "slice").groupBy("name", "slice")
    slice_stats = sorted(
        collect_rows(grouped.agg(F.count("*"), F.min("at"), F.max("at")))
    )
    hot_slices = [row for row in slice_stats if row[0] == -1]
    assert len(slice_stats) - len(hot_slices) == 5000
    assert max(count for _, _, count, _, _ in hot_slices) < 25_000
    assert all(
        earlier[4] < later[3] for earlier, later in zip(hot_slices, hot_slices[1:])
    )


@pytest.mark.parametrize("slice_rows", [2, 1_000_000])
def test_running_aggregates_match_python_reference(spark, slice_rows):
    rng = random.Random(3)
    rows = [
        {
            "name": rng.choice("aaaabc"),
            "at": i,
            "value": i % 7 if rng.random() < 0.1 else None,
        }
        for i in range(400)
    ]
    with settings(spark, forced_slicing_settings(slice_rows)):
        result_df = ordered.with_running_aggregates(
            make_df(
                spark,
                "name string, at bigint, value bigint",
                rng.sample(rows, len(rows)),
            ),
            ["name"],
            ["at"],
            earlier=ordered.count_before(),
            later_values=ordered.count_after(isnotnull("value")),
            peak=ordered.max_before("value"),
            next_peak=ordered.max_after("value"),
            previous=ordered.last_before("value"),
            following=ordered.first_after("value"),
        )

    def compute_expected(row: dict) -> tuple:
        group_rows = [other for other in rows if other["name"] == row["name"]]
        index = group_rows.index(row)
        before, after = (
            [other["value"] for other in frame if other["value"] is not None]
            for frame in (group_rows[:index], group_rows[index + 1 :])
        )
        max_values = max(before, default=None), max(after, default=None)
        nearest_values = before[-1] if before else None, after[0] if after else None
        return *row.values(), index, len(after), *max_values, *nearest_values

    assert_same_rows(collect_rows(result_df), map(compute_expected, rows))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_regular_join_above_broadcast_threshold(spark, how):
    df = spark.range(600).selectExpr(
        "nullif(if(id % 2 = 0, id % 3, id), 2) AS key", "id"
    )
    lookup_df = spark.range(1, 300).selectExpr("id AS key", "-id AS entry")
    with settings(
        spark, forced_slicing_settings(20) | {BROADCAST_BYTES_SETTING: "500"}
    ):
        joined_df = skew_aware_join(df, lookup_df, ["key"], how)
    assert Counter(collect_rows(joined_df)) == Counter(
        collect_rows(df.join(lookup_df, "key", how))
    )


def test_hot_key_is_spread_across_partitions_without_forced_broadcast(
    spark, as_if_huge, capsys
):
    df = spark.range(900).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    joined_df = skew_aware_join(
        df, spark.range(900).selectExpr("id AS key", "-id AS entry"), ["key"]
    )
    partition_ids_df = (
        joined_df.withColumn("task", spark_partition_id())
        .filter("key = 0")
        .select("task")
    )
    assert partition_ids_df.count() == 300 and partition_ids_df.distinct().count() > 1
    joined_df.explain()
    ordered.with_running_aggregates(
        df, ["key"], ["id"], previous=ordered.last_before("id")
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_global_row_numbers_are_consecutive_across_partitions(spark, as_if_huge):
    df = spark.range(1000).selectExpr("id * 7919 % 1000 AS at")
    assert collect_rows(ordered.with_global_row_number(df, ["at"])) == [
        (i, i + 1) for i in range(1000)
    ]


def test_range_join_handles_many_overlapping_ranges_in_one_series(spark, as_if_huge):
    rng = random.Random(5)
    times = [datetime(2024, 1, 1) + timedelta(seconds=second) for second in range(2000)]
    stored_times = times[::3]
    bounds = [(times[300], times[310])] * 60 + [
        sorted(rng.sample(times, 2)) for _ in range(30)
    ]
    result_df = ranges.rows_in_ranges(
        make_df(
            spark,
            "name string, datetime timestamp_ntz",
            ({"name": "a", "datetime": time} for time in stored_times),
        ),
        make_df(
            spark,
            "request_id bigint, name string, start timestamp_ntz, end timestamp_ntz",
            (
                {"request_id": request_id, "name": "a", "start": start, "end": end}
                for request_id, (start, end) in enumerate(bounds)
            ),
        ),
        ["name"],
    )
    expected = [
        (request_id, position, time)
        for request_id, (start, end) in enumerate(bounds)
        for position, time in enumerate(
            (time for time in stored_times if start <= time <= end), 1
        )
    ]
    assert (
        sorted(collect_rows(result_df, "request_id", "position", "datetime"))
        == expected
    )
