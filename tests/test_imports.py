"""Test imports of historical CSV files and JSON messages. All malformed input is synthetic."""

import json
import math
import re
from datetime import UTC, datetime
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from quotelake import BARS, TICKS
from quotelake.plans.writing import transfers
from quotelake.sources import bar_files, exports
from quotelake.workspace import new_folder_path
from tests.support import (
    assert_same_rows,
    bar,
    make_df,
    make_records_df,
    collect_rows,
    settings,
    tick,
    write_dataset,
)

KEY_FIELDS_JSON = '"symbol":"S1","exchange":"XA","datetime":"2024-11-01 09:00:00"'

REASON_BY_PAYLOAD = {
    f"{{{KEY_FIELDS_JSON}}}": None,
    f' {{{KEY_FIELDS_JSON},"name":null,"volume":-0.0,"turnover":1e400,"other":{{"a":1,"a":2}}}}\n': None,
    f'{{{KEY_FIELDS_JSON},"volume":"wrong at first","volume":12345678901234567890123456789012345678901}}': None,
    f'{{{KEY_FIELDS_JSON},"symbol":"","local_time":"2024-11-01T09:00:00.5-23:59"}}': None,
    None: "not one complete JSON object",
    "": "not one complete JSON object",
    "null": "not one complete JSON object",
    f"[{{{KEY_FIELDS_JSON}}}]": "not one complete JSON object",
    f"{{{KEY_FIELDS_JSON}": "not one complete JSON object",
    f"{{{KEY_FIELDS_JSON}}} and more": "not one complete JSON object",
    f"{{{KEY_FIELDS_JSON}}}]": "not one complete JSON object",
    f"{{{KEY_FIELDS_JSON}}},{{{KEY_FIELDS_JSON}}}": "not one complete JSON object",
    f"{{{KEY_FIELDS_JSON},'name':'a'}}": "not one complete JSON object",
    f'{{{KEY_FIELDS_JSON},"volume":NaN}}': "not one complete JSON object",
    f'{{{KEY_FIELDS_JSON},"symbol":7}}': "symbol is not a string",
    f'{{{KEY_FIELDS_JSON},"name":true}}': "name is not a string",
    f'{{{KEY_FIELDS_JSON},"name":{{"a":"b"}}}}': "name is not a string",
    f'{{{KEY_FIELDS_JSON},"volume":"NaN"}}': "volume is not a number",
    f'{{{KEY_FIELDS_JSON},"volume":1,"volume":"2"}}': "volume is not a number",
    f'{{{KEY_FIELDS_JSON},"exchange":null}}': "exchange is missing",
    f'{{{KEY_FIELDS_JSON.replace("symbol", "Symbol")}}}': "symbol is missing",
    f'{{{KEY_FIELDS_JSON},"datetime":"2023-02-29 09:00:00"}}': "datetime is not a valid time",
    f'{{{KEY_FIELDS_JSON},"datetime":"2024-11-01 09:00:00.1234567"}}': "datetime is not a valid time",
    f'{{{KEY_FIELDS_JSON},"local_time":""}}': "local_time is not a valid time",
}

REASON_BY_LINE = {
    "S1,XA,1h,2024-11-01 09:00:00,1,,NaN,+1.5,-2E3,1e-2,7": None,
    "S1,XA,1h,2024-10-31T21:30:00-03:30,2,,NaN,+1.5,-2E3,1e-2,7": None,
    "S1,XA,1h,2024-11-01 09:00:00,1,2,3,4,5,6": "not 11 fields",
    '"S,1",XA,1h,2024-11-01 09:00:00,1,2,3,4,5,6,7': "not 11 fields",
    "S1,,1h,2024-11-01 09:00:00,1,2,3,4,5,6,7": "exchange is empty",
    "S1,XA,1h,2024-11-01 24:00:00,1,2,3,4,5,6,7": "datetime is not a valid time",
    "S1,XA,1h,2024-11-01 09:00:00.5,1,2,3,4,5,6,7": "datetime is not a valid time",
    "S1,XA,1h,2024-11-01 09:00:00+08:60,1,2,3,4,5,6,7": "datetime is not a valid time",
    "S1,XA,1h,2024-11-01 09:00:00,inf,2,3,4,5,6,7": "volume is not a number",
    "S1,XA,1h,2024-11-01 09:00:00,1, 2,3,4,5,6,7": "turnover is not a number",
    "S1,XA,1h,2024-11-01 09:00:00,1,2,3,4,5,6,7\n": "close_price is not a number",
}


def read_time(text: str) -> datetime:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?", text
    ):
        raise ValueError(text)
    parsed = datetime.fromisoformat(text)
    aware = (
        parsed if parsed.tzinfo else parsed.replace(tzinfo=ZoneInfo("Asia/Shanghai"))
    )
    return aware.astimezone(UTC).replace(tzinfo=None)


def reference_parse_tick(payload: str) -> tuple:
    """Parse one tick message with the standard ``json`` module, raising if it is invalid."""
    fields = json.loads(payload, parse_int=float, parse_constant=read_time)
    values = []
    for name in TICKS.columns:
        value = fields.get(name)
        if value is not None or name in TICKS.key:
            if not isinstance(value, float if name in TICKS.measures else str):
                raise ValueError(name)
            value = read_time(value) if name in TICKS.times else value
        values.append(value)
    return tuple(values)


def reference_parse_ticks(messages: list[dict]) -> list[tuple]:
    latest_by_key = {}
    for message in sorted(messages, key=lambda message: message["message_id"]):
        try:
            row = reference_parse_tick(message["payload"])
        except (ValueError, TypeError, AttributeError):
            continue
        latest_by_key[row[: len(TICKS.key)]] = row
    return list(latest_by_key.values())


def test_sample_message_import_matches_reference_parser(spark, sample_data):
    messages = pq.read_table(f"{sample_data}/tick_messages.parquet").to_pylist()
    imported_df = transfers.import_tick_messages(spark, sample_data)
    assert_same_rows(
        collect_rows(imported_df), reference_parse_ticks(messages), tolerance=0
    )


def test_preview_converts_timestamps_to_utc_and_keeps_missing_local_time_null(
    spark, tmp_path
):
    payloads = [
        f'{{{KEY_FIELDS_JSON},"local_time":"2024-11-01 09:00:00.25"}}',
        f'{{{KEY_FIELDS_JSON},"local_time":"2024-11-01T03:00:01+02:00"}}',
        f"{{{KEY_FIELDS_JSON}}}",
        f'{{{KEY_FIELDS_JSON},"local_time":"2024-11-31 09:00:00"}}',
    ]
    messages = [
        {"message_id": n, "payload": payload} for n, payload in enumerate(payloads)
    ]
    data_dir = write_dataset(tmp_path, tick_messages=messages * 2)
    utc = datetime(2024, 11, 1, 1)
    assert sorted(collect_rows(transfers.optional_localtime_in(spark, data_dir))) == [
        (0, utc, utc.replace(microsecond=250_000)),
        (1, utc, utc.replace(second=1)),
        (2, utc, None),
    ]


def test_bad_messages_are_quarantined_with_reason(spark, store):
    messages = [
        {
            "message_id": message_id,
            "payload": payload and payload.replace("XA", f"X{message_id}"),
        }
        for message_id, payload in enumerate(REASON_BY_PAYLOAD)
    ]
    rejected_df = store.import_tick_messages(
        make_df(spark, "tick_messages", messages * 2)
    )
    expected_reasons = [
        entry for entry in enumerate(REASON_BY_PAYLOAD.values()) if entry[1]
    ]
    assert sorted(collect_rows(rejected_df, "message_id", "reason")) == expected_reasons
    assert sorted(map(repr, collect_rows(store.ticks.live()))) == sorted(
        map(repr, reference_parse_ticks(messages))
    )


def test_bad_lines_are_quarantined_and_import_is_idempotent(spark, store):
    raw_lines = [*REASON_BY_LINE, "symbol,exchange", "", None]
    lines = [
        {"line_id": n, "file_name": "a.csv", "raw_line": text}
        for n, text in enumerate(raw_lines)
    ]
    expected = (
        "S1",
        "XA",
        "1h",
        datetime(2024, 11, 1, 1),
        2,
        None,
        math.nan,
        1.5,
        -2000,
        0.01,
        7,
    )
    for _ in range(2):
        rejected_df = store.import_bar_lines(make_df(spark, "bar_lines", lines))
        assert dict(collect_rows(rejected_df, "raw_line", "reason")) == {
            line: reason for line, reason in REASON_BY_LINE.items() if reason
        }
        assert_same_rows(collect_rows(store.bars.live()), [expected])
    assert (
        store.table("bad_bar_lines", bar_files.BAD_LINES).rows().count()
        == rejected_df.count()
    )


def test_line_ids_preserve_file_order_across_partitions(spark, tmp_path):
    raw_lines = [str(n) if n % 50 == 0 else "" for n in range(3001)]
    (tmp_path / "a.csv").write_text("\n".join(raw_lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = collect_rows(
            bar_files.read_lines(spark, str(tmp_path)), "line_id", "raw_line"
        )
    assert [text for _, text in sorted(dict(lines).items())] == raw_lines


EDGE_CASE_TAGS = [
    "",
    " ",
    " a ",
    "007",
    "#a",
    'a,"b"',
    '""',
    "a\\",
    "a\r\nb",
    "\r",
    "\ufeffa",
    "\0a",
]


@pytest.mark.parametrize("record", [BARS, TICKS], ids=["bars", "ticks"])
@hypothesis_settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.text(max_size=6), st.none() | st.floats()),
        min_size=100,
        max_size=100,
    )
)
@example(
    [
        (tag, value)
        for tag in EDGE_CASE_TAGS
        for value in (None, math.nan, -math.inf, -0.0)
    ]
)
def test_csv_export_round_trip_is_lossless(spark, record, values):
    time = datetime(2024, 3, 10, 2, 30, 0, 120)
    if record is BARS:
        rows = [bar(time, value, symbol=tag, bar_interval=tag) for tag, value in values]
    else:
        rows = [
            tick(time, value, symbol=tag, name=tag, local_time=time)
            for tag, value in values
        ]
        rows.append(tick(time, name=None, local_time=None))
    source_df = make_records_df(spark, record, rows)
    export_dir = new_folder_path(spark, "export")
    exports.write_csv(source_df, record, export_dir, "America/New_York")
    actual = collect_rows(exports.read_csv(spark, record, export_dir), *record.columns)
    assert sorted(map(repr, actual)) == sorted(
        map(repr, collect_rows(source_df, *record.columns))
    )
