"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quotelake.schema import BARS, TICKS, RecordType, to_ddl
from quotelake.sizes import (
    BROADCAST_BYTES_SETTING,
    SLICE_ROWS_SETTING,
    SMALL_INPUT_SETTING,
)
from quotelake.sources.dataset import SCHEMAS

# Force the large-input code paths on small inputs: lookup tables are size-checked, then broadcast.
LARGE_INPUT_SETTINGS = {SMALL_INPUT_SETTING: "0"}

# Force the huge-input code paths on small inputs: groups are sliced and broadcasts are disabled.
HUGE_INPUT_SETTINGS = LARGE_INPUT_SETTINGS | {
    SLICE_ROWS_SETTING: "3",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(ddl: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with null."""
    fields = (field.split() for field in ddl.split(","))
    schema = pa.schema((name, _ARROW_TYPES[sql_type]) for name, sql_type in fields)
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is a dataset table name or a DDL string."""
    ddl = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def make_records_df(
    spark: SparkSession, record_type: RecordType, rows: Iterable[dict]
) -> DataFrame:
    return make_df(
        spark, f"{to_ddl(record_type.types)}, seq bigint, batch_id bigint", rows
    )


def write_dataset(folder: Path, **tables: Iterable[dict]) -> str:
    """Write a Parquet dataset, leaving any unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def bar(time: datetime, price: float = 10.0, **changes) -> dict:
    key = {"symbol": "S1", "exchange": "XA", "bar_interval": "1h", "datetime": time}
    return key | dict.fromkeys(BARS.measures, price) | {"deleted": False} | changes


def tick(time: datetime, price: float = 10.0, **changes) -> dict:
    key = {
        "symbol": "S1",
        "exchange": "XA",
        "datetime": time,
        "name": "first",
        "local_time": None,
    }
    return key | dict.fromkeys(TICKS.measures, price) | {"deleted": False} | changes


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each dataset table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance=1e-9
) -> None:
    """Assert that rows match in any order, with a float tolerance and NaN equal to NaN."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def forced_slicing_settings(rows_per_slice: int) -> dict[str, str]:
    """Return settings that force sampling and slicing by ``rows_per_slice``, even on tiny inputs."""
    return LARGE_INPUT_SETTINGS | {SLICE_ROWS_SETTING: str(rows_per_slice)}


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        is_close = math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 1000)
        return is_close or (math.isnan(a) and math.isnan(b))
    return a == b
