"""Test the physical plan properties that the jobs rely on at scale."""

from datetime import UTC, datetime, timedelta
from functools import partial
from threading import Barrier
from types import SimpleNamespace

import pytest

from quotelake import BARS, TICKS
from quotelake.operators import history, records
from quotelake.operators.joins import skew_aware_join
from quotelake.operators.overview import compute_series_extents
from quotelake.operators.ranges import prefilter_by_ranges
from quotelake.plans.quality import feeds, stored
from quotelake.plans.reading import requests
from quotelake.plans.research import series
from quotelake.sizes import BROADCAST_BYTES_SETTING, is_small
from quotelake.sources.dataset import Dataset
from quotelake.store import live_rows
from quotelake.workspace import (
    SHARED_FOLDER_SETTING,
    checkpoint,
    new_folder_path,
    run_concurrently,
    get_shared_folder,
)
from tests.support import bar, make_df, make_records_df, collect_rows, settings


@pytest.fixture
def plan(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_load_prunes_partitions_and_pushes_down_series_filter(spark, store, plan):
    months = [datetime(2024, month, 15) for month in (1, 2, 3)]
    for _ in range(2):
        store.bars.put(make_records_df(spark, BARS, map(bar, months)))
    february = months[1].replace(tzinfo=UTC)
    loaded_df = store.bars.load(
        february, february, symbol="S1", exchange="XA", bar_interval="1h"
    )
    assert all("period=2024-02-01" in file for file in loaded_df.inputFiles())
    filters = [
        line
        for line in plan(loaded_df).splitlines()
        if line.startswith("PushedFilters")
    ]
    assert filters and all("EqualTo(symbol,S1)" in line for line in filters)


def test_compacted_table_is_read_without_join_or_shuffle(spark, store, plan):
    for _ in range(2):
        store.bars.put(make_records_df(spark, BARS, [bar(datetime(2024, 1, 1))]))
    assert "Join" in plan(store.bars.rows())
    store.bars.compact()
    plan_text = plan(store.bars.rows())
    assert "Join" not in plan_text and "Exchange" not in plan_text


def find_wide_shuffles(plan_text: str) -> list[str]:
    return [
        node
        for node in plan_text.split("\n\n")
        if ") Exchange" in node and "turnover" in node
    ]


def test_serving_few_requests_shuffles_full_tick_rows_once(
    spark, sample_data, as_if_large, plan
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_text = plan(requests.load_ticks(spark, sample_data))
    assert len(find_wide_shuffles(plan_text)) == 1
    assert "GreaterThanOrEqual(datetime," in plan_text


def test_data_between_distant_requests_is_pruned(spark, store, as_if_large):
    days = [datetime(2024, 1, 1) + timedelta(n) for n in range(90)]
    store.bars.put(make_records_df(spark, BARS, map(bar, days)))
    load_requests = [
        bar(day, request_id=day.month, utc_offset_minutes=0)
        for day in (days[3], days[80])
    ]
    load_requests = [
        row | dict.fromkeys(("start_time", "end_time"), row["datetime"])
        for row in load_requests
    ]
    load_requests = make_df(spark, "load_requests", load_requests)
    assert not any(
        "2024-02-01" in file for file in store.bars.serve(load_requests).inputFiles()
    )
    filtered_df = prefilter_by_ranges(
        store.bars.live(),
        history.get_valid_ranges(load_requests, BARS, "UTC"),
        BARS.series,
    )
    retained_days = {day for (day,) in collect_rows(filtered_df, "datetime")}
    assert {days[3], days[80]} <= retained_days and len(retained_days) <= 4


def test_read_does_not_shuffle_unchanged_series(spark, store, as_if_large, plan):
    hours = [datetime(2024, 1, 1) + timedelta(hours=n) for n in range(100)]
    store.bars.put(
        make_records_df(spark, BARS, (bar(t, symbol=s) for t in hours for s in "AB"))
    )
    store.bars.put(
        make_records_df(spark, BARS, (bar(t, 1, symbol="A") for t in hours[10:60:2]))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not find_wide_shuffles(plan(store.bars.rows()))
        with settings(spark, {BROADCAST_BYTES_SETTING: "500"}):
            df = store.bars.rows()
        plan_tree = plan(df).partition("\n\n")[0]
    # Too many keys changed to broadcast, so only rows near the changed keys are shuffled.
    assert "BroadcastHashJoin LeftAnti" in plan_tree.partition("SortMergeJoin")[0]
    assert "BroadcastHashJoin LeftSemi" in plan_tree.partition("- Exchange")[2]
    assert sorted(collect_rows(df.groupBy("volume").count())) == [(1, 25), (10, 175)]


def test_delete_reads_full_rows_only_from_matching_partitions(
    spark, store, as_if_large
):
    monthly_bars = [
        bar(datetime(2024, month, 1), symbol=f"S{month}") for month in (1, 2, 3)
    ]
    store.bars.put(make_records_df(spark, BARS, monthly_bars))
    live_df = live_rows(
        store.bars.table.snapshot(), lambda df: df.filter("symbol = 'S2'")
    )
    assert ["period=2024-02-01" in file for file in live_df.inputFiles()] == [True]


def test_bulk_write_range_partitions_files_by_series(spark, store, as_if_huge):
    rows = [
        bar(datetime(2024, 1, 1, n % 10), symbol=f"S{n // 10:02}") for n in range(400)
    ]
    store.bars.put(make_records_df(spark, BARS, rows))
    files_df = (
        store.bars.rows().selectExpr("symbol", "input_file_name() AS file").distinct()
    )
    assert files_df.select("file").distinct().count() == 4 and files_df.count() < 40 + 4


def test_as_of_load_does_not_checkpoint_measure_columns(
    spark, odd_data, as_if_huge, monkeypatch
):
    schemas, df_class = set(), type(spark.range(0))
    original = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: schemas.add(str(df)) or original(df)
    )
    requests.load_ticks_as_of(spark, odd_data)
    assert schemas and not any("price" in schema for schema in schemas)


def test_latest_per_key_deduplicates_before_shuffle(spark, odd_data, plan):
    plan_text = plan(
        records.latest_per_key(Dataset(spark, odd_data).feed(TICKS), TICKS.key)
    )
    assert "row_number(), 1, Partial" in plan_text


def test_overview_prunes_measure_columns(spark, odd_data, plan):
    plan_text = plan(
        compute_series_extents(Dataset(spark, odd_data).stored(TICKS), TICKS)
    )
    assert "price" not in plan_text and "partial_count" in plan_text


@pytest.mark.parametrize(
    "job", [stored.audit_bars, stored.audit_ticks, stored.off_session_ticks]
)
def test_row_level_checks_do_not_shuffle(spark, odd_data, plan, job):
    plan_text = plan(job(spark, odd_data))
    assert "hashpartitioning" not in plan_text.partition("Scan ExistingRDD")[0]
    assert ") Exchange" not in plan_text


def test_window_over_skewed_series_is_partitioned_by_slice(
    spark, odd_data, as_if_huge, plan
):
    shuffles = [
        line
        for line in plan(series.quote_at_bar_close(spark, odd_data)).splitlines()
        if line.startswith("Arguments: hashpartitioning")
    ]
    assert "_slice" in shuffles[0]


def test_join_on_few_series_pushes_down_symbol_filter(
    spark, odd_data, as_if_large, plan
):
    keys_df = spark.sql(
        "VALUES ('007', 'XNW'), (NULL, 'XNW') AS wanted(symbol, exchange)"
    )
    joined_df = skew_aware_join(
        Dataset(spark, odd_data).stored(TICKS), keys_df, TICKS.series, "left_semi"
    )
    [filters] = [
        line
        for line in plan(joined_df).splitlines()
        if line.startswith("PushedFilters")
    ]
    assert "007" in filters
    assert [row.symbol for row in joined_df.select("symbol").distinct().collect()] == [
        "007"
    ]


def test_reconciliation_shuffles_each_side_once_without_measures(
    spark, odd_data, as_if_huge, plan
):
    nodes = plan(feeds.reconcile_ticks(spark, odd_data)).split("\n\n")
    shuffles = [node for node in nodes if ") Exchange" in node]
    assert len([node for node in shuffles if "_key_hash" in node]) == 2
    assert not any("price" in node for node in shuffles)


@pytest.mark.parametrize(
    "job", [requests.load_ticks, requests.request_coverage, stored.bar_gaps]
)
def test_range_joins_are_planned_as_equi_joins(spark, odd_data, as_if_huge, plan, job):
    plan_text = plan(job(spark, odd_data))
    assert not any(
        name in plan_text for name in ("Cartesian", "NestedLoop", "SinglePartition")
    )


def test_is_small_is_false_if_any_input_is_large(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**9)
    assert is_small(small_df, small_df.union(small_df))
    assert not is_small(small_df, small_df.join(large_df.limit(1), "id"))


def test_checkpoint_size_is_based_on_files_not_lineage(spark):
    small_df = spark.range(10)
    large_df = small_df.selectExpr(
        "id", "explode(sequence(1, 200000)) AS n"
    ).selectExpr("xxhash64(id, n)")
    assert is_small(checkpoint(small_df))
    assert not is_small(checkpoint(large_df))


def test_input_of_unknown_size_is_treated_as_large(spark):
    assert not is_small(spark.sql("VALUES (current_timestamp())"))
    assert not is_small(spark.createDataFrame([(1,)], "id bigint"))


def test_concurrent_actions_inherit_isolated_local_properties(spark):
    sc, barrier = spark.sparkContext, Barrier(2)

    def swap_label(label: str) -> tuple[str, str]:
        inherited = sc.getLocalProperty("label")
        sc.setLocalProperty("label", label)
        barrier.wait(timeout=30)
        return inherited, sc.getLocalProperty("label")

    sc.setLocalProperty("label", "caller")
    labels = run_concurrently(spark, partial(swap_label, "a"), partial(swap_label, "b"))
    assert labels == [("caller", "a"), ("caller", "b")]


def test_scratch_paths_are_under_shared_folder(spark):
    assert new_folder_path(spark, "a").startswith(
        f"file:{spark.conf.get(SHARED_FOLDER_SETTING)}/"
    )


def test_cluster_requires_shared_folder_setting():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
