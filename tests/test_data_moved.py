"""Test that full rows are shuffled once per write and query results are not shuffled."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quotelake import TICKS
from quotelake.operators import ranges
from quotelake.operators.joins import split_by_changes
from quotelake.plans.writing import concurrency, shifts
from quotelake.sizes import BROADCAST_BYTES_SETTING, SORT_BYTES_SETTING
from tests.support import (
    LARGE_INPUT_SETTINGS,
    bar,
    forced_slicing_settings,
    make_df,
    make_records_df,
    collect_rows,
    settings,
    tick,
    write_dataset,
)

TIMES = [datetime(2024, 1, 1) + timedelta(seconds=n) for n in range(4)]
NO_AUTO_BROADCAST_SETTINGS = LARGE_INPUT_SETTINGS | {
    "spark.sql.autoBroadcastJoinThreshold": "-1"
}


@pytest.fixture
def shuffles(spark, capsys):
    """Yield a function that lists the Exchange nodes in a plan containing all given columns."""

    def find_shuffles(df: DataFrame, *columns: str) -> list[str]:
        df.explain("formatted")
        exchanges = [
            node
            for node in capsys.readouterr().out.split("\n\n")
            if ") Exchange" in node
        ]
        return [
            node for node in exchanges if all(f"{name}#" in node for name in columns)
        ]

    with settings(spark, NO_AUTO_BROADCAST_SETTINGS):
        yield find_shuffles


@pytest.fixture
def tick_writes(monkeypatch, shuffles) -> list[int]:
    """Record the number of full-row shuffles in each write to the ticks table."""
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, path: str, **options) -> None:
        if "/ticks/" in path:
            shuffle_counts.append(len(shuffles(writer._df, "turnover")))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return shuffle_counts


def feed(store, *rows: tuple[int, int], **tags: str) -> None:
    """Apply a tick feed built from ``(second, seq)`` pairs, using ``seq`` as the price."""
    ticks = (tick(TIMES[second], seq, seq=seq, **tags) for second, seq in rows)
    feed_df = make_records_df(store.spark, TICKS, ticks)
    store.ticks.apply_feed(feed_df.withColumn("deleted", lit(False)))


def collect_stored_rows(store) -> list[tuple]:
    df = store.ticks.rows().selectExpr(
        "symbol", "second(datetime)", "last_price", "deleted"
    )
    return sorted(collect_rows(df))


def test_feed_is_shuffled_once(store, tick_writes):
    feed(store, (0, 1), (0, 5), (0, 5), (1, 2))
    feed(store, (0, 3), (1, 6), (1, 4))
    assert collect_stored_rows(store) == [("S1", 0, 5, False), ("S1", 1, 6, False)]
    assert tick_writes == [1, 1]


def test_feed_is_scanned_once_before_sorted_write(spark, store, as_if_large):
    feed(store, (0, 1))
    ticks = (tick(time, seq, seq=seq) for seq, time in enumerate(TIMES, 2))
    feed_df = make_records_df(spark, TICKS, ticks)
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = feed_df.rdd.map(lambda row: rows_read.add(1) or row).toDF(
        feed_df.schema
    )
    store.ticks.apply_feed(instrumented_df.withColumn("deleted", lit(False)))
    assert collect_stored_rows(store) == [("S1", n, n + 2, False) for n in range(4)]
    # The write scans the input twice because Spark samples it to pick range partition bounds.
    assert rows_read.value == 3 * len(TIMES)


def test_large_feed_is_sorted_into_more_partitions_than_session_default(spark, store):
    ticks = (
        tick(TIMES[0] + timedelta(seconds=n), seq=n, batch_id=0) for n in range(300)
    )
    with settings(spark, LARGE_INPUT_SETTINGS | {SORT_BYTES_SETTING: "10000"}):
        store.ticks.save_calls(make_records_df(spark, TICKS, ticks))
    counts_df = (
        store.ticks.rows()
        .selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
    )
    rows_per_file = [count for (count,) in collect_rows(counts_df, "count")]
    assert sum(rows_per_file) == 300 and max(rows_per_file) <= 30


def test_compaction_does_not_shuffle_full_rows(spark, store, tick_writes):
    feed(store, (0, 1), (1, 2), (3, 9))
    feed(store, (1, 3), (2, 4))
    store.ticks.put(make_records_df(spark, TICKS, [tick(TIMES[3], 5)]))
    with settings(spark, {SORT_BYTES_SETTING: "1000"}):
        store.ticks.compact()
    assert tick_writes == [1, 1, 1, 0]
    feed(store, (3, 9))
    assert collect_stored_rows(store) == [
        ("S1", n, price, False) for n, price in enumerate((1, 3, 4, 5))
    ]


def test_skewed_key_is_deduplicated_before_sorted_write(spark, store, tick_writes):
    with settings(spark, forced_slicing_settings(3)):
        feed(store, *((0, seq) for seq in range(200)), (1, 200))
    assert collect_stored_rows(store) == [("S1", 0, 199, False), ("S1", 1, 200, False)]
    assert tick_writes == [2]


def test_read_after_multiple_writes_does_not_shuffle(spark, store, shuffles):
    minutes = [TIMES[0] + timedelta(minutes=n) for n in range(100)]
    store.ticks.put(
        make_records_df(spark, TICKS, (tick(time, 7, symbol="S2") for time in minutes))
    )
    feed(store, (0, 1), (1, 2))
    feed(store, (1, 3), (2, 4))
    store.ticks.delete(symbol="S2", exchange="XA")
    # The single update fits under the broadcast threshold, but the deleted keys do not.
    with settings(spark, {BROADCAST_BYTES_SETTING: "500"}):
        assert not shuffles(store.ticks.rows())
        live_rows = [("S1", 0, 1, False), ("S1", 1, 3, False), ("S1", 2, 4, False)]
        assert collect_stored_rows(store) == live_rows + 100 * [("S2", 0, 7, True)]


def test_read_once_shuffles_only_rows_in_changed_ranges(spark, store, shuffles):
    store.ticks.put(make_records_df(spark, TICKS, (tick(time, 7) for time in TIMES)))
    feed(store, (1, 1), (2, 2))
    feed(store, (0, 3), symbol="S2")
    store.ticks.delete(symbol="S2", exchange="XA")
    live_df = store.ticks.live(read_once=True)
    assert len(shuffles(live_df)) == 1
    assert not shuffles(live_df.select("last_price"), "turnover")
    result_df = live_df.selectExpr("symbol", "second(datetime)", "last_price")
    assert sorted(collect_rows(result_df)) == [
        ("S1", n, price) for n, price in enumerate((7, 1, 2, 7))
    ]

    base_df, changes_df = (
        store.ticks.table.changes(*versions).written_rows()
        for versions in ((0, 1), (1, 4))
    )
    overlapping_df, unchanged_df = split_by_changes(
        base_df, changes_df, TICKS.key, "datetime"
    )
    assert sorted(collect_rows(overlapping_df, "datetime")) == [
        (TIMES[1],),
        (TIMES[2],),
    ]
    assert sorted(collect_rows(unchanged_df, "datetime")) == [(TIMES[0],), (TIMES[3],)]


def test_shift_overviews_do_not_materialize_overwritten_keys(
    spark, tmp_path, as_if_large, monkeypatch
):
    submitted = [
        bar(TIMES[0], 2, seq=2, batch_id=1, gateway_name="HIST1"),
        bar(TIMES[0], 3, seq=3, batch_id=1),
    ]
    stored = [bar(TIMES[0], 1), bar(TIMES[1], 10)]
    data_dir = write_dataset(tmp_path / "data", stored_bars=stored, bar_feed=submitted)
    written_paths = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, path: str, **options) -> None:
        written_paths.append(path)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    result_df = shifts.operate_bar_store(
        spark, data_dir, str(tmp_path / "store"), shifts=1
    )
    metrics = collect_rows(result_df, "shift", "row_count", "close_checksum")
    assert sorted(metrics) == [(1, 2, 13), (2, 2, 13)]
    assert all(str(tmp_path / "store") in path for path in written_paths)


def test_concurrent_store_access_does_not_shuffle_query_results(
    spark, tmp_path, shuffles, monkeypatch
):
    bounds = {"start_time": TIMES[0], "end_time": TIMES[-1], "utc_offset_minutes": 0}
    data_dir = write_dataset(
        tmp_path,
        stored_ticks=[tick(TIMES[0])],
        tick_feed=[tick(time, seq=n, batch_id=n) for n, time in enumerate(TIMES)],
        load_requests=[
            tick(TIMES[0], request_id=n, kind="tick", **bounds) for n in range(3)
        ],
    )
    served_dfs = []
    original = concurrency._rows_per_save
    monkeypatch.setattr(
        concurrency, "_rows_per_save", lambda df: served_dfs.append(df) or original(df)
    )
    result_df = concurrency.concurrent_store_access(spark, data_dir, recorders=1)
    assert len(served_dfs) == 3
    assert not any(shuffles(df, "_first", "datetime") for df in served_dfs)
    key_shuffles = [
        node for df in served_dfs for node in shuffles(df, "request_id", "datetime")
    ]
    assert all("side#" in node for node in key_shuffles)
    assert not shuffles(result_df, "turnover")
    assert collect_rows(result_df) == [("S1", "XA", 4, 4, 0, 0, 0)]


def test_serve_does_not_expose_part_of_concurrent_write(spark, store, monkeypatch):
    feed(store, (0, 1))
    next_day = TIMES[0] + timedelta(1)
    table = store.ticks.table
    stale_snapshot = table.snapshot()
    store.ticks.put(make_records_df(spark, TICKS, [tick(TIMES[1]), tick(next_day)]))
    monkeypatch.setattr(table, "snapshot", [table.snapshot(), stale_snapshot].pop)
    bounds = {"start_time": TIMES[0], "end_time": next_day, "utc_offset_minutes": 0}
    requests_df = make_df(
        spark, "load_requests", [tick(TIMES[0], request_id=1, **bounds)]
    )
    assert collect_rows(store.ticks.serve(requests_df), "datetime") == [(TIMES[0],)]


def test_joining_labels_preserves_result_rows_and_positions(spark, store):
    feed(store, (0, 1), (1, 2), (2, 3))
    bounds = {"start_time": TIMES[0], "end_time": TIMES[-1], "utc_offset_minutes": 0}
    requests_df = make_df(
        spark, "load_requests", [tick(TIMES[0], request_id=1, **bounds)]
    )
    schema = "symbol string, exchange string, datetime timestamp_ntz, mark int"
    labels_df = make_df(spark, schema, (tick(TIMES[n], mark=n) for n in (1, 3)))
    served_df = store.ticks.serve(requests_df, labels_df)
    assert sorted(collect_rows(served_df, "position", "mark")) == [
        (1, None),
        (2, 1),
        (3, None),
    ]


@pytest.mark.parametrize(("limit", "by_block"), [(100_000, 0), (0, 2)])
def test_range_join_uses_few_blocks_for_long_ranges_and_returns_all_rows(
    spark, shuffles, limit, by_block
):
    def time_expr(seconds_expr: str) -> str:
        return f"TIMESTAMP_NTZ '2024-01-01' + ({seconds_expr}) * INTERVAL 1 SECOND"

    df = spark.range(100_000).selectExpr(
        "'a' AS name", "id", f"{time_expr('id')} AS datetime"
    )
    requests_df = spark.range(10).selectExpr(
        "id AS request_id",
        "'a' AS name",
        f"{time_expr('id * 999')} start",
        f"{time_expr('90000 + id')} end",
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: str(limit)}):
        result_df = ranges.rows_in_ranges(df, requests_df, ["name"])
    assert len(shuffles(result_df, "_block")) == by_block
    metrics_df = result_df.groupBy("request_id").agg(
        F.count("*"), F.max("position"), F.sum("id")
    )
    id_ranges = [range(n * 999, 90_001 + n) for n in range(10)]
    assert sorted(collect_rows(metrics_df)) == [
        (n, len(ids), len(ids), sum(ids)) for n, ids in enumerate(id_ranges)
    ]
