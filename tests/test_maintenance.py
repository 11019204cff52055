"""Test that maintenance jobs can be safely interrupted and rerun."""

import shutil
from datetime import datetime

import pytest
from quotelake.operators.overview import compute_series_extents
from quotelake.plans.research import series
from quotelake.plans.writing import deletes, transfers
from tests.support import bar, write_dataset

MONTHS = [datetime(2024, month, 5) for month in (1, 2, 3)]


@pytest.mark.parametrize("job", [transfers.export_bar_files, series.merged_history])
def test_export_to_existing_directory_reflects_new_input(spark, tmp_path, job):
    def run_export(num_bars: int):
        bars = map(bar, MONTHS[:num_bars])
        interval = {"bar_interval": "1h", "step_seconds": 3600}
        data_dir = write_dataset(
            tmp_path / str(num_bars), stored_bars=bars, interval_codes=[interval]
        )
        return job(spark, data_dir, str(tmp_path / "output"))

    assert [df.count() for df in [run_export(1), run_export(3)]] == [1, 3]
