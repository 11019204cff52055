"""Test save, load, delete and overview operations through the store API."""

import math
import random
from datetime import UTC, date, datetime, timedelta, timezone

import pytest

from quotelake import BARS, TICKS, MarketStore
from quotelake.operators.validation import build_known_codes
from quotelake.schema import to_ddl
from quotelake.sources.dataset import Dataset
from tests.support import (
    bar,
    make_df,
    make_records_df,
    collect_rows,
    tick,
    write_dataset,
)

T1, T2, T3 = (datetime(2024, 1, 31, 23) + timedelta(hours=n) for n in range(3))
MICROSECOND = timedelta(microseconds=1)
TICK_SERIES = {"symbol": "S1", "exchange": "XA"}
BAR_SERIES = TICK_SERIES | {"bar_interval": "1h"}
FULL_TIME_RANGE = datetime.min, datetime.max


@pytest.mark.parametrize(
    ("record", "make", "series"), [(BARS, bar, BAR_SERIES), (TICKS, tick, TICK_SERIES)]
)
def test_series_lifecycle(spark, store, record, make, series):
    table = store.of(record)

    def save(*rows):
        sequenced_rows = [row | {"seq": seq} for seq, row in enumerate(rows)]
        return table.save(
            make_records_df(spark, record, sequenced_rows), order_by="seq"
        )

    def load(start=T1, end=T3):
        loaded_df = table.load(
            start.replace(tzinfo=UTC), end.replace(tzinfo=UTC), **series
        )
        return collect_rows(loaded_df, "datetime", "volume")

    assert save() is True
    assert (load(), table.delete(**series), collect_rows(table.overview())) == (
        [],
        0,
        [],
    )

    other_series_rows = [make(T1, 1, exchange="XB"), make(T1, 2, symbol="s1")]
    save(make(T3, 30), make(T1, 10), make(T2, 20), *other_series_rows)
    save(make(T2, 21), make(T2, 22))
    assert load() == [(T1, 10), (T2, 22), (T3, 30)]
    assert load(T1 + MICROSECOND, T3 - MICROSECOND) == load(T2, T2) == [(T2, 22)]
    assert load(T3, T1) == []

    assert [table.delete(**series), table.delete(**series), table.count(**series)] == [
        3,
        0,
        0,
    ]
    save(make(T2, 23))
    assert load() == [(T2, 23)]
    assert table.rows().count() == 5
    assert collect_rows(
        table.overview(), "symbol", "exchange", "row_count", "end_datetime"
    ) == [
        ("S1", "XA", 1, T2),
        ("S1", "XB", 1, T1),
        ("s1", "XA", 1, T1),
    ]


def test_random_operations_match_reference_model(spark, store):
    rng, model = random.Random(7), {}
    times = [T1 + timedelta(days=20 * n) for n in range(4)]
    for step in range(14):
        symbol = rng.choice("AB")
        if step % 5 == 4:
            store.bars.compact()
        elif step % 3 == 2:
            tombstones = {
                k: (v[0], True) for k, v in model.items() if k[0] == symbol and not v[1]
            }
            assert store.bars.delete(**BAR_SERIES | {"symbol": symbol}) == len(
                tombstones
            )
            model |= tombstones
        else:
            rows = [bar(time, step, symbol=symbol) for time in rng.sample(times, 2)]
            store.bars.put(make_records_df(spark, BARS, rows))
            model |= {(symbol, row["datetime"]): (step, False) for row in rows}
        stored_rows = collect_rows(
            store.bars.rows(), "symbol", "datetime", "volume", "deleted"
        )
        assert sorted(stored_rows) == sorted(
            key + value for key, value in model.items()
        )


@pytest.mark.parametrize(
    ("rows", "order_by", "message"),
    [
        ([bar(T1), bar(T2, bar_interval=None)], None, "null key"),
        ([bar(T1, 1), bar(T1, 2)], None, "share the key"),
        ([bar(T1, volume=None), bar(T1, turnover=None)], None, "share the key"),
        (
            [bar(T1, 1, seq=5), bar(T1, 2, seq=5), bar(T1, 3, seq=4)],
            "seq",
            "share the key",
        ),
    ],
)
def test_rejected_save_writes_nothing(spark, store, rows, order_by, message):
    with pytest.raises(ValueError, match=message):
        store.bars.save(make_records_df(spark, BARS, rows), order_by)
    assert store.bars.rows().isEmpty()


def test_save_writes_validated_rows_even_if_source_changes(
    spark, store, tmp_path, monkeypatch
):
    source_df = Dataset(
        spark, write_dataset(tmp_path, stored_bars=[bar(T1, 1)])
    ).stored(BARS)
    original_put = store.bars.put

    def overwrite_source_then_put(df) -> None:
        write_dataset(tmp_path, stored_bars=[bar(T1, 2)])
        original_put(df)

    monkeypatch.setattr(store.bars, "put", overwrite_source_then_put)
    store.bars.save(source_df)
    assert collect_rows(store.bars.live(), "volume") == [(1,)]


def test_opening_store_does_not_modify_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.codegen.hugeMethodLimit")
    original_conf = session.conf.getAll
    bars_df = Dataset(session, write_dataset(tmp_path)).live(BARS)
    MarketStore(session, str(tmp_path)).bars.put(bars_df)
    assert session.conf.getAll == original_conf


def test_exact_duplicates_and_superseded_ties_do_not_conflict(spark, store):
    store.bars.save(make_records_df(spark, BARS, [bar(T1, math.nan)] * 2))
    sequenced_rows = [bar(T2, 1, seq=1), bar(T2, 2, seq=1), bar(T2, 3, seq=2)]
    store.bars.save(make_records_df(spark, BARS, sequenced_rows), order_by="seq")
    [(first,), (second,)] = collect_rows(
        store.bars.load(*FULL_TIME_RANGE, **BAR_SERIES), "volume"
    )
    assert math.isnan(first) and second == 3


def test_null_key_rejects_and_reports_entire_batch(spark, store):
    feed = [
        bar(T1, seq=1, batch_id=1),
        bar(T2, seq=2, batch_id=2),
        bar(None, seq=3, batch_id=2),
    ]
    rejected_df = store.bars.save_calls(make_records_df(spark, BARS, feed))
    assert collect_rows(rejected_df, "batch_id", "null_datetime", "first_bad_seq") == [
        (2, 1, 3)
    ]
    assert collect_rows(store.bars.live(), "datetime") == [(T1,)]


def test_tick_upsert_without_local_time_sets_it_to_null(spark, store):
    series = {"symbol": "A'B\\", "exchange": "XA"}
    original_df = make_records_df(
        spark, TICKS, [tick(T1, local_time=T2, name="青岚", **series)]
    )
    store.ticks.save(original_df)
    loaded_df = store.ticks.load(*FULL_TIME_RANGE, **series)
    store.ticks.save(original_df.drop("local_time"))
    shanghai_time = T2 + timedelta(hours=8)
    assert collect_rows(loaded_df, "name", "db_local_time", "gateway_name") == [
        ("青岚", shanghai_time, "DB")
    ]
    assert collect_rows(
        store.ticks.load(*FULL_TIME_RANGE, **series), "db_local_time"
    ) == [(None,)]


def test_reserved_words_are_accepted_as_column_names(spark, store):
    bars_df = make_records_df(spark, BARS, [bar(T1)])
    ticks_df = make_records_df(spark, TICKS, [tick(T1, local_time=T2)])
    store.bars.save(bars_df.withColumnRenamed("bar_interval", "interval"))
    store.ticks.save(ticks_df.withColumnRenamed("local_time", "localtime"))
    assert collect_rows(store.bars.live(), "bar_interval") == [("1h",)]
    assert collect_rows(store.ticks.live(), "local_time") == [(T2,)]


def test_wall_clock_and_timezone_aware_timestamps_resolve_to_same_instant(spark, store):
    wall_clock = datetime(2024, 2, 1, 7, 59, 59, 999999)
    utc = T2 - MICROSECOND
    store.bars.save(make_records_df(spark, BARS, [bar(wall_clock, 1)]), wall_clock=True)
    tz_aware_schema = to_ddl(BARS.types | {"datetime": "timestamp"})
    store.bars.save(make_df(spark, tz_aware_schema, [bar(utc.replace(tzinfo=UTC), 2)]))
    stored_rows = collect_rows(store.bars.rows(), "datetime", "volume", "period")
    assert stored_rows == [(utc, 2, date(2024, 1, 1))]

    other_tz_time = utc.replace(tzinfo=UTC).astimezone(timezone(timedelta(hours=-5)))
    loaded_df = store.bars.load(wall_clock, other_tz_time, **BAR_SERIES)
    assert collect_rows(loaded_df, "db_datetime") == [(wall_clock,)]


def test_put_if_absent_skips_existing_and_deleted_keys(spark, store):
    store.bars.restore(
        make_df(spark, "stored_bars", [bar(T1, 1), bar(T2, 2, deleted=True)])
    )
    incoming_df = make_records_df(spark, BARS, [bar(time, 9) for time in (T1, T2, T3)])
    assert collect_rows(store.bars.put_if_absent(incoming_df), "datetime") == [(T3,)]
    assert collect_rows(store.bars.put_if_absent(incoming_df)) == []
    assert sorted(collect_rows(store.bars.live(), "datetime", "volume")) == [
        (T1, 1),
        (T3, 9),
    ]


def test_serve_returns_rows_for_valid_requests(spark, store):
    store.bars.put(make_records_df(spark, BARS, [bar(T1), bar(T2), bar(T3)]))
    defaults = BAR_SERIES | {"utc_offset_minutes": 0, "end_time": T3}
    requests = [
        defaults | {"request_id": 1, "start_time": T2},
        defaults | {"request_id": 2},
    ]
    result_df = store.bars.serve(make_df(spark, "load_requests", requests))
    assert sorted(collect_rows(result_df, "request_id", "position", "datetime")) == [
        (1, 1, T2),
        (1, 2, T3),
    ]


def test_save_and_overview_validate_against_known_codes(spark, store):
    known_codes = build_known_codes(
        make_df(spark, "exchange_codes", [{"exchange": "XA"}]),
        make_df(spark, "interval_codes", [{"bar_interval": "1h"}]),
    )
    strict_store = MarketStore(spark, store.root, known_codes=known_codes)
    df = make_records_df(spark, BARS, [bar(T1), bar(T1, bar_interval="1H")])
    with pytest.raises(ValueError, match="unknown bar_interval code '1H'"):
        strict_store.bars.save(df)
    store.bars.save(df)
    with pytest.raises(ValueError, match="unknown bar_interval code '1H'"):
        strict_store.bars.overview()
    store.bars.delete(**BAR_SERIES | {"bar_interval": "1H"})
    assert collect_rows(strict_store.bars.overview(), "bar_interval") == [("1h",)]


def test_rejects_invalid_schema_and_incomplete_series_key(spark, store):
    df = make_records_df(spark, BARS, [bar(T1)])
    with pytest.raises(ValueError, match="lack the columns"):
        store.bars.save(df.drop("turnover"))
    with pytest.raises(ValueError, match="must be timestamps"):
        store.bars.save(df.withColumn("datetime", df.datetime.cast("string")))
    with pytest.raises(ValueError, match="named by"):
        store.bars.delete(symbol="S1")
