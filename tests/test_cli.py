"""End-to-end CLI tests, from creating a store to migrating it."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from quotelake.cli import main
from tests.support import bar, collect_rows, write_dataset

SERIES_ARGS = ["--symbol", "S1", "--exchange", "XA", "--interval", "1h"]


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_store_commands_end_to_end(command, tmp_path):
    store_dir = tmp_path / "store"
    migrated_dir = tmp_path / "copy"
    data_dir = write_dataset(
        tmp_path / "data", bar_feed=[bar(datetime(2024, 11, 1, 9), seq=1)]
    )
    command("save", store_dir, "bars", f"{data_dir}/bar_feed.parquet", "--wall-clock")
    command("export", store_dir, "bars", tmp_path / "files")
    assert command("delete", store_dir, "bars", *SERIES_ARGS) == "deleted 1 rows\n"
    assert "S1" not in command("overview", store_dir, "bars")

    command("restore", store_dir, "bars", tmp_path / "files")
    assert len(command("compact", store_dir, "bars").splitlines()) == 3
    command("migrate", store_dir, migrated_dir)
    bounds = "--start", "2024-11-01 09:00", "--end", "2024-11-01T01:00Z"
    command(
        "load", migrated_dir, "bars", *SERIES_ARGS, *bounds, "--to", tmp_path / "loaded"
    )
    assert pq.read_table(tmp_path / "loaded")["datetime"].to_pylist() == [
        datetime(2024, 11, 1, 1)
    ]


def test_import_bars_reports_bad_lines_and_keeps_row_from_later_file(
    command, store, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "symbol,exchange\nno bar\nS1,XA,1h,2024-11-01 09:00:00,1,,,,,,"
    )
    (tmp_path / "b.csv").write_text("S1,XA,1h,2024-11-01T01:00:00Z,2,,,,,,")
    assert "not 11 fields" in command("import-bars", store.root, tmp_path / "*.csv")
    assert collect_rows(store.bars.live(), "volume") == [(2,)]


def test_jobs_are_listed_and_run_by_name(command, odd_data):
    assert "audit_ticks" in command("jobs")
    assert "qva2501" in command("run", "tick_overview", odd_data, "--zone", "UTC")
    with pytest.raises(SystemExit):
        command("run", "audit_ticks", odd_data, "--zone", "UTC")


def test_run_passes_output_zone_series_and_range_to_job(command, tmp_path):
    feed = [
        bar(datetime(2024, 1, 1, hour), hour, seq=hour, batch_id=1)
        for hour in (1, 2, 3)
    ]
    data_dir = write_dataset(tmp_path / "data", bar_feed=feed)
    result_dir = tmp_path / "result"
    options = (
        "--output",
        tmp_path / "store",
        "--zone",
        "Europe/Berlin",
        "--to",
        result_dir,
    )
    bounds = "--start", "2024-01-01 03:00", "--end", "2024-01-01 09:00"
    command("run", "save_then_load_bars", data_dir, *options, *SERIES_ARGS, *bounds)
    assert pq.read_table(result_dir)["volume"].to_pylist() == [2, 3]
    assert "S1" in command("overview", tmp_path / "store", "bars", "--stored")


def test_overview_rejects_unknown_codes_in_recorded_feed(
    command, tmp_path, empty_data, capsys
):
    data_dir = write_dataset(
        tmp_path / "data", bar_feed=[bar(datetime(2024, 11, 1, 9), seq=1)]
    )
    store_dir = tmp_path / "store"
    checkpoint_dir = tmp_path / "progress"
    command(
        "record",
        store_dir,
        "bars",
        f"{data_dir}/bar_feed.*",
        "--progress",
        checkpoint_dir,
    )
    with pytest.raises(SystemExit):
        command("overview", store_dir, "bars", "--codes", empty_data)
    assert "unknown" in capsys.readouterr().err
