from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from quotelake.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    capture_plan,
    with_conflicting_columns,
)


def test_slots_are_evenly_distributed_across_shards():
    slot_counts = Counter(build_lookup_table(64))
    assert set(slot_counts) == set(range(64))
    assert set(slot_counts.values()) == {1024, 1025}


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = build_lookup_table(64)
    after = build_lookup_table(set(range(64)) - {17})
    assert 17 not in after
    assert sum(old not in (17, new) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize("shards, size", [(0, 7), (8, 7), (3, 91), (1, 1)])
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_sharded_rows_match_lookup_table_and_round_trip(spark, tmp_path):
    rows = [
        *((n, "made up") for n in range(200)),
        (7, ""),
        (None, None),
        (None, "x" * 10**6),
    ]
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, rows), "shard", "slot"),
        5,
        table_size=101,
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    stored, lookup_table = stored.withColumn(
        "hash", xxhash64("doc_id")
    ).collect(), build_lookup_table(5, 101)
    assert Counter(row[:2] for row in stored) == Counter(rows)
    assert all(row.shard == lookup_table[row.hash % 101] for row in stored)
    assert_columns_preserved(stored[0], "slot")


def test_assign_shards_avoids_shuffle_and_python_execution(spark, capsys):
    plan = capture_plan(assign_shards(spark.range(10), 4, key=["id"]), capsys)
    assert "BroadcastHashJoin" in plan
    assert not any(
        operator in plan for operator in ("partitioning(", "Python", "ExistingRDD")
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
