"""Streaming results are unaffected by batch boundaries, row order, duplicates and restarts."""

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quotelake import BARS, TICKS, MarketStore
from quotelake.plans import all_jobs, read_expected_sql
from quotelake.sources.dataset import SCHEMAS, Dataset
from quotelake.streaming import recorder, summaries
from quotelake.workspace import run_concurrently
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    bar,
    connect_duckdb,
    make_records_df,
    collect_rows,
    tick,
)

STREAMED_TABLES = ["bar_feed", "tick_feed", "delete_requests"]
NOON = datetime(2024, 1, 31, 12)


def write_stream_file(data_dir: Path, table_name: str, table) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def compact_all(spark, base_dir: Path) -> None:
    """Compact the streaming jobs' tables under `base_dir`, simulating a maintenance job."""
    summary_classes = {
        "stream_tick_overview": summaries.TickOverview,
        "stream_gateway_health": summaries.GatewayHealth,
        "stream_minute_bars": summaries.MinuteBars,
        "stream_recording_spells": summaries.RecordingSpells,
    }
    ledger_paths = {
        name: next((base_dir / name).rglob("ledger")) for name in summary_classes
    }
    tables = [
        cls(spark, str(ledger_paths[name].parent))
        for name, cls in summary_classes.items()
    ]
    for bars_path in base_dir.glob("stream_*/bars"):
        store = MarketStore(spark, str(bars_path.parent))
        tables += [store.bars, store.ticks]
    run_concurrently(spark, *(table.compact for table in tables))


@pytest.mark.parametrize("size", ["large", "small and often compacted"])
def test_restarts_with_out_of_order_and_duplicate_rows_match_reference_sql(
    request, spark, odd_data, tmp_path, size
):
    if size == "large":
        request.getfixturevalue("as_if_large")
    jobs = [job for name, job in all_jobs().items() if name.startswith("stream_")]
    source_tables = {
        name: pq.read_table(f"{odd_data}/{name}.parquet") for name in SCHEMAS
    }
    input_dir = tmp_path / "data"
    for name in source_tables.keys() - STREAMED_TABLES:
        write_stream_file(input_dir, name, source_tables[name])

    # The edge-case feeds are out of order, and these slices overlap to produce duplicates.
    for start, end in [(0.6, 1.0), (0.0, 0.35), (0.25, 0.7)]:
        for name in STREAMED_TABLES:
            size = source_tables[name].num_rows
            write_stream_file(
                input_dir,
                name,
                source_tables[name][int(start * size) : int(end * size)],
            )
        tasks = (
            partial(job, spark, str(input_dir), str(tmp_path / job.__name__))
            for job in jobs
        )
        results = run_concurrently(spark, *tasks)
        if size != "large" and start != 0.25:
            compact_all(spark, tmp_path)

    for job, result_df in zip(jobs, results, strict=True):
        assert_same_rows(
            collect_rows(result_df),
            connect_duckdb(odd_data).sql(read_expected_sql(job)).fetchall(),
        )


def test_replay_preserves_deletes_and_quarantines_null_keys_once(
    spark, store, tmp_path
):
    rows = [bar(NOON, 1, seq=1), bar(NOON, 2, seq=2), bar(None, seq=3)]
    for row in rows:
        write_stream_file(
            tmp_path, "bar_feed", make_arrow_table(SCHEMAS["bar_feed"], [row])
        )
    feed_df = Dataset(spark, str(tmp_path)).stream("bar_feed", bytes_per_batch=1)

    query = recorder.record_feed(store.bars, feed_df, str(tmp_path / "first"))
    query.awaitTermination()
    assert len(query.recentProgress) == len(rows)
    assert store.bars.delete(symbol="S1", exchange="XA", bar_interval="1h") == 1
    store.bars.compact()
    recorder.record_feed(
        store.bars, feed_df, str(tmp_path / "second")
    ).awaitTermination()

    assert collect_rows(store.bars.rows(), "volume", "deleted") == [(2, True)]
    assert collect_rows(recorder.get_quarantine_table(store.bars).rows(), "seq") == [
        (3,)
    ]


def test_large_micro_batches_handle_empty_input_null_keys_duplicates_and_late_data(
    spark, store, tmp_path, as_if_large
):
    # This date does not exist in java.sql.Date's hybrid Julian/Gregorian calendar.
    calendar_gap_ts = datetime(1582, 10, 10)
    batches = [
        [],
        [tick(calendar_gap_ts, 5, seq=5), *2 * [tick(NOON, None, seq=6, name=None)]],
        [tick(None, seq=7), *2 * [tick(NOON, seq=8, symbol=None)]],
        [
            tick(calendar_gap_ts, 1, seq=1),
            tick(NOON, 2, seq=2),
            tick(NOON, 3, seq=3, symbol=""),
        ],
    ]
    for rows in batches:
        write_stream_file(
            tmp_path, "tick_feed", make_arrow_table(SCHEMAS["tick_feed"], rows)
        )
        feed_df = Dataset(spark, str(tmp_path)).feed_stream(TICKS)
        recorder.record_feed(
            store.ticks, feed_df, str(tmp_path / "progress")
        ).awaitTermination()

    stored_rows = collect_rows(store.ticks.rows(), "symbol", "datetime", "volume")
    assert_same_rows(
        stored_rows, [("S1", calendar_gap_ts, 5.0), ("S1", NOON, None), ("", NOON, 3.0)]
    )
    assert sorted(
        collect_rows(recorder.get_quarantine_table(store.ticks).rows(), "seq")
    ) == [(7,), (8,)]


@pytest.mark.parametrize(
    ("record", "make"), [(BARS, bar), (TICKS, tick)], ids=["bars", "ticks"]
)
def test_replay_does_not_overwrite_corrections_or_newer_writes(
    spark, store, tmp_path, record, make
):
    table = store.of(record)
    feed_name = f"{record.kind}_feed"
    next_hour = NOON + timedelta(hours=1)
    feed_rows = [make(NOON, 1, seq=1), make(next_hour, 1, seq=2)]
    write_stream_file(
        tmp_path, feed_name, make_arrow_table(SCHEMAS[feed_name], feed_rows)
    )

    def replay(checkpoint_name: str) -> list[tuple]:
        feed_df = Dataset(spark, str(tmp_path)).feed_stream(record)
        recorder.record_feed(
            table, feed_df, str(tmp_path / checkpoint_name)
        ).awaitTermination()
        return sorted(
            collect_rows(table.live().filter("symbol = 'S1'"), "datetime", "volume")
        )

    table.save_calls(
        make_records_df(spark, record, [make(next_hour, 9, seq=9, batch_id=1)])
    )
    assert replay("first") == [(NOON, 1), (next_hour, 9)]
    table.save(make_records_df(spark, record, [make(NOON, 2)]))
    assert replay("corrected") == [(NOON, 2), (next_hour, 9)]
    for volume in range(20):
        table.put(make_records_df(spark, record, [make(NOON, volume, symbol="other")]))
    assert replay("after other writes") == [(NOON, 2), (next_hour, 9)]
    table.compact()
    assert replay("compacted") == [(NOON, 2), (next_hour, 9)]


@pytest.mark.parametrize(
    ("kind", "bound"),
    [(summaries.MinuteBars, "datetime"), (summaries.RecordingSpells, "spell_end")],
)
def test_micro_batch_time_range_is_pushed_down_to_history_scan(
    spark, tmp_path, monkeypatch, capsys, kind, bound
):
    summary = kind(spark, str(tmp_path))
    summary.add(make_records_df(spark, TICKS, [tick(NOON, seq=1)]))
    monkeypatch.setattr(summary.summary, "upsert", lambda df: df.explain("formatted"))
    summary.add(make_records_df(spark, TICKS, [tick(NOON + timedelta(hours=3), seq=2)]))
    assert f"GreaterThanOrEqual({bound},2024-01-31T14:5" in capsys.readouterr().out


def test_failure_between_ledger_and_summary_writes_counts_ticks_exactly_once(
    spark, tmp_path, monkeypatch
):
    first_df, second_df = (
        make_records_df(spark, TICKS, [tick(NOON + timedelta(n))]) for n in range(2)
    )
    interrupted = summaries.TickOverview(spark, str(tmp_path))
    interrupted.add(first_df)

    def fail_upsert(_):
        raise InterruptedError

    monkeypatch.setattr(interrupted.summary, "upsert", fail_upsert)
    with pytest.raises(InterruptedError):
        interrupted.add(second_df)

    resumed = summaries.TickOverview(spark, str(tmp_path))
    for _ in range(2):
        resumed.add(second_df)
        assert collect_rows(resumed.rows(), "row_count") == [(2,)]


def test_minute_bar_is_deleted_when_its_only_price_is_retracted(spark, tmp_path):
    bars = summaries.MinuteBars(spark, str(tmp_path))
    for seq, price, expected_highs in [
        (2, 99, [(99,)]),
        (1, 500, [(99,)]),
        (3, 0, []),
        (4, 7, [(7,)]),
    ]:
        bars.add(make_records_df(spark, TICKS, [tick(NOON, price, seq=seq)]))
        assert collect_rows(bars.rows(), "high_price") == expected_highs


def test_late_tick_merges_sessions_across_compactions(spark, tmp_path):
    sessions = summaries.RecordingSpells(spark, str(tmp_path))

    def at(seconds: float) -> datetime:
        return datetime(2024, 2, 1) + timedelta(seconds=seconds)

    def compact_and_add_ticks(*offsets: float) -> list[tuple]:
        sessions.compact()
        sessions.add(
            make_records_df(spark, TICKS, [tick(at(offset)) for offset in offsets])
        )
        return sorted(
            collect_rows(sessions.rows(), "spell_start", "spell_end", "tick_count")
        )

    assert compact_and_add_ticks(0, 600) == [(at(0), at(0), 1), (at(600), at(600), 1)]
    assert compact_and_add_ticks(300) == [(at(0), at(600), 3)]
    assert compact_and_add_ticks(-300, 300, 900.5) == [
        (at(-300), at(600), 4),
        (at(900.5), at(900.5), 1),
    ]
