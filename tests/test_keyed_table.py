"""Test that KeyedTable writes are atomic, leave existing files intact and never lose updates."""

from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from quotelake.schema import TableSpec, to_ddl
from quotelake.sizes import SORT_BYTES_SETTING
from quotelake.sources import keyed_table
from quotelake.sources.folder import Folder
from quotelake.sources.keyed_table import KeyedTable
from quotelake.workspace import run_concurrently
from tests.support import (
    HUGE_INPUT_SETTINGS,
    LARGE_INPUT_SETTINGS,
    assert_same_rows,
    make_df,
    collect_rows,
    settings,
)

SPEC = TableSpec(
    key_types={"name": "string", "datetime": "timestamp_ntz"},
    value_types={"value": "bigint"},
    period_unit="day",
)
MONDAY = datetime(2024, 1, 1)
TUESDAY = datetime(2024, 1, 2)


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path), SPEC)


def put(table: KeyedTable, *rows: tuple) -> None:
    table.upsert(
        make_df(
            table.spark, to_ddl(SPEC.types), (dict(zip(SPEC.columns, r)) for r in rows)
        )
    )


def collect_table_rows(table: KeyedTable) -> list[tuple]:
    return sorted(collect_rows(table.rows(), *SPEC.columns))


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def increment(snapshot):
    return snapshot.rows().filter("name = 'a'").withColumn("value", col("value") + 1)


def test_upsert_adds_files_only_to_affected_partitions(table, tmp_path):
    put(table, ("a", MONDAY, 1), ("a", TUESDAY, 1))
    before = get_file_mtimes(tmp_path)
    put(table)
    assert get_file_mtimes(tmp_path) == before
    put(table, ("a", TUESDAY, 2))
    after = get_file_mtimes(tmp_path)
    assert before.items() <= after.items()
    new_files = [
        path for path in after.keys() - before.keys() if path.suffix == ".parquet"
    ]
    assert {path.parents[1].name for path in new_files} == {"period=2024-01-02"}


def test_failed_upsert_leaves_files_unchanged(table, tmp_path):
    put(table, ("a", MONDAY, 1))
    before = get_file_mtimes(tmp_path)
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(table.rows().withColumn("value", raise_error("stopped")))
    assert get_file_mtimes(tmp_path) == before


def test_snapshot_is_isolated_from_later_writes_and_compaction(table):
    put(table, ("a", MONDAY, 1))
    original_df = table.rows()
    lazy_snapshot = table.snapshot()
    put(table, ("a", MONDAY, 2))
    table.compact()
    assert (
        collect_rows(original_df, "value")
        == collect_rows(lazy_snapshot.rows(), "value")
        == [(1,)]
    )


@pytest.mark.parametrize("name", ["c", None])
def test_read_returns_latest_rows_under_all_size_settings(spark, table, name):
    noon = MONDAY.replace(hour=12)
    put(table, ("a", MONDAY, 1), ("a", noon, 1), ("b", MONDAY, 1), ("a", TUESDAY, 1))
    put(table, ("a", noon, 2), ("b", MONDAY, 2), (name, MONDAY, 2), (name, noon, 2))
    put(table, ("b", MONDAY, 3), (name, noon, 3), ("a", TUESDAY, 3))
    expected = [("a", MONDAY, 1), ("a", noon, 2), ("a", TUESDAY, 3), ("b", MONDAY, 3)]
    expected += [(name, MONDAY, 2), (name, noon, 3)]
    for size_settings in ({}, LARGE_INPUT_SETTINGS, HUGE_INPUT_SETTINGS):
        with settings(spark, size_settings):
            assert_same_rows(collect_rows(table.rows(), *SPEC.columns), expected)


def test_read_once_handles_null_keys_and_duplicates_like_default_read(spark, table):
    noon = MONDAY.replace(hour=12)
    night = MONDAY.replace(hour=23)
    retained = [
        ("a", noon, 1),
        ("a", noon, 1),
        ("b", MONDAY, 1),
        (None, MONDAY, 1),
        ("", noon, None),
    ]
    put(table, *retained, ("a", MONDAY, 1), ("a", MONDAY, 1))
    put(table, ("a", MONDAY, 2), ("a", night, 2), ("b", noon, 2), (None, MONDAY, 2))
    put(table, ("a", night, None), (None, MONDAY, 3))
    expected = [
        *retained,
        ("a", MONDAY, 2),
        ("a", night, None),
        ("b", noon, 2),
        (None, MONDAY, 3),
    ]
    for size_settings in ({}, LARGE_INPUT_SETTINGS, HUGE_INPUT_SETTINGS):
        with settings(spark, size_settings):
            result_df = table.snapshot().rows(read_once=True)
            assert_same_rows(collect_rows(result_df, *SPEC.columns), expected)


def test_compaction_preserves_rows_and_reports_superseded_folders(table):
    put(table, ("a", MONDAY, 1), ("b", MONDAY, 1), ("a", TUESDAY, 1))
    put(table, ("a", MONDAY, 2))
    put(table, ("a", MONDAY, 3))
    expected = [("a", MONDAY, 3), ("a", TUESDAY, 1), ("b", MONDAY, 1)]
    assert collect_table_rows(table) == expected
    assert table.compact(min_batches=2) == {date(2024, 1, 1)}
    assert collect_table_rows(table) == expected

    superseded = table.superseded_folders()
    assert [folder.removeprefix(f"{table.path}/") for folder in superseded] == [
        f"period=2024-01-01/batch={batch}" for batch in (1, 2, 3)
    ]
    input_files = [file.partition("/period=")[2] for file in table.rows().inputFiles()]
    batch_dirs = {path.rpartition("/")[0] for path in input_files}
    assert batch_dirs == {"2024-01-01/batch=3.5", "2024-01-02/batch=1"}


@pytest.mark.parametrize("most_ranges", [128, 2])
def test_compacted_files_have_disjoint_key_ranges(
    spark, table, monkeypatch, most_ranges
):
    monkeypatch.setattr(keyed_table, "_MOST_KEY_RANGES", most_ranges)
    times = [MONDAY + timedelta(microseconds=n) for n in range(30)]
    keys = [(name, time) for name in (None, "", "a", "a ", "é'") for time in times]
    for step in (1, 2, 3):
        put(table, *((*key, step) for key in keys[::step]))
    with settings(spark, LARGE_INPUT_SETTINGS | {SORT_BYTES_SETTING: "2000"}):
        table.compact()
    files = [
        pq.ParquetFile(path).read().to_pylist()
        for path in sorted(table.rows().inputFiles())
    ]
    assert len(files) == 8 and max(map(len, files)) <= 25
    expected = [
        (*key, max(s for s in (1, 2, 3) if n % s == 0)) for n, key in enumerate(keys)
    ]
    assert [tuple(row.values()) for rows in files for row in rows] == expected


def test_reads_and_writes_skip_unrelated_partitions_and_old_batches(
    table, tmp_path, monkeypatch
):
    for value in range(20):
        put(table, ("a", MONDAY, value))
    before = get_file_mtimes(tmp_path)
    put(table)
    assert get_file_mtimes(tmp_path) == before

    listed_dirs = set()
    original_partition_values = Folder.partition_values

    def spy_partition_values(
        folder: Folder, column: str, below: str = "."
    ) -> list[str]:
        listed_dirs.add(below)
        return original_partition_values(folder, column, below)

    monkeypatch.setattr(Folder, "partition_values", spy_partition_values)
    client = KeyedTable(table.spark, table.path, SPEC)
    put(client, ("a", TUESDAY, 1))
    assert collect_rows(
        client.snapshot().in_periods({TUESDAY.date()}).rows(), "value"
    ) == [(1,)]
    non_staging_dirs = {name for name in listed_dirs if not name.startswith("_draft")}
    assert non_staging_dirs == {".", "_batches/20", "_batches/21", "period=2024-01-02"}
    assert not any(
        "2024-01-01" in str(path)
        for path in get_file_mtimes(tmp_path).keys() - before.keys()
    )


def test_compaction_succeeds_and_preserves_concurrent_writes(table, monkeypatch):
    put(table, ("a", MONDAY, 1), ("b", MONDAY, 1), ("a", TUESDAY, 1))
    stale_snapshot = table.snapshot()
    put(table, ("a", MONDAY, 2))
    with monkeypatch.context() as patch:
        patch.setattr(table, "snapshot", lambda: stale_snapshot)
        assert table.compact() == {MONDAY.date(), TUESDAY.date()}
    assert collect_table_rows(table) == [
        ("a", MONDAY, 2),
        ("a", TUESDAY, 1),
        ("b", MONDAY, 1),
    ]
    assert table.snapshot().parts == {MONDAY.date(): [1.5, 2], TUESDAY.date(): [1.5]}


def test_interrupted_multi_partition_write_is_atomic(table, monkeypatch):
    renames = []
    original_rename = Folder.rename_if_free

    def fail_on_third_rename(folder: Folder, source: str, target: str) -> bool:
        if len(renames) == 2:
            raise InterruptedError
        renames.append(target)
        return original_rename(folder, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename_if_free", fail_on_third_rename)
        put(table, ("a", MONDAY, 1), ("a", TUESDAY, 1))
    assert collect_table_rows(table) == []
    put(table, ("b", MONDAY, 2))
    assert collect_table_rows(table) == [
        ("a", MONDAY, 1),
        ("a", TUESDAY, 1),
        ("b", MONDAY, 2),
    ]


@pytest.mark.parametrize(("rival", "attempts", "value"), [("a", 2, 11), ("b", 1, 2)])
def test_update_retries_only_on_key_conflict(table, rival, attempts, value):
    put(table, ("a", MONDAY, 1))
    read_versions = []

    def increment_with_concurrent_write(snapshot):
        if not read_versions:
            put(table, (rival, MONDAY, 10))
        read_versions.append(snapshot.version)
        return increment(snapshot)

    table.update(increment_with_concurrent_write)
    assert (len(read_versions), collect_table_rows(table)[0]) == (
        attempts,
        ("a", MONDAY, value),
    )


def test_concurrent_clients_do_not_lose_writes(spark, table):
    put(table, ("a", MONDAY, 0))
    clients = [KeyedTable(spark, table.path, SPEC) for _ in range(6)]
    run_concurrently(
        spark,
        *(partial(client.update, increment) for client in clients[:3]),
        partial(put, clients[3], ("b", MONDAY, 1)),
        partial(put, clients[4], ("c", MONDAY, 1)),
        clients[5].compact,
    )
    assert collect_table_rows(table) == [
        ("a", MONDAY, 3),
        ("b", MONDAY, 1),
        ("c", MONDAY, 1),
    ]


def test_opening_table_with_mismatched_schema_raises(spark, table):
    with pytest.raises(ValueError, match="other columns"):
        KeyedTable(spark, table.path, SPEC.with_values(more="double"))
