"""Test job edge cases on small inputs against manually computed results."""

import math
from datetime import date, datetime, timedelta

import pytest

from quotelake.plans import all_jobs
from quotelake.schema import BOOK_PRICE_COLUMNS
from tests.support import assert_same_rows, bar, collect_rows, tick, write_dataset

NAN = math.nan
MICROSECOND = timedelta(microseconds=1)
PARAMETRIZE_KINDS = pytest.mark.parametrize(
    ("kind", "make"), [("bar", bar), ("tick", tick)]
)


def at(minutes: float = 0, day: int = 1) -> datetime:
    """Return 01:00 UTC plus ``minutes`` on the given day of July 2024 (July 1 is a Monday)."""
    return datetime(2024, 7, day, 1) + timedelta(minutes=minutes)


def july(day: int) -> date:
    return date(2024, 7, day)


def minute_bar(time: datetime, price: float = 10.0, **changes) -> dict:
    return bar(time, price, bar_interval="1m", **changes)


def daily_bar(day: int, price: float, **changes) -> dict:
    """Build a daily bar that starts at midnight Shanghai time."""
    return bar(at(-9 * 60, day), price, bar_interval="d", **changes)


def session(day: int, start: datetime, end: datetime) -> dict:
    return {
        "exchange": "XA",
        "trading_day": july(day),
        "open_time": start,
        "close_time": end,
    }


def feed(*rows: dict) -> list[dict]:
    """Build a feed with ``seq`` from 1, one batch per row by default, and every row duplicated."""
    return [{"seq": n, "batch_id": n} | row for n, row in enumerate(rows, 1)] * 2


def make_request(
    request_id: int, kind: str, after_seq: int = 0, time_range=(None, None), **changes
) -> dict:
    bounds = {
        "start_time": time_range[0],
        "end_time": time_range[1],
        "utc_offset_minutes": 0,
    }
    return (
        bar(None, request_id=request_id, kind=kind, after_seq=after_seq)
        | bounds
        | changes
    )


def with_floats(row: tuple) -> tuple:
    return tuple(float(value) if type(value) is int else value for value in row)


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(
        job_name: str, columns: str, expected: list[tuple], **tables
    ) -> None:
        exchange_codes = [{"exchange": "XA", "time_zone": "Asia/Shanghai"}]
        data_dir = write_dataset(tmp_path, exchange_codes=exchange_codes, **tables)
        actual = collect_rows(all_jobs()[job_name](spark, data_dir), *columns.split())
        assert_same_rows(map(with_floats, actual), map(with_floats, expected))

    return assert_job_output


@PARAMETRIZE_KINDS
def test_reconcile_distinguishes_null_from_nan_and_ignores_deleted_flag(
    check, kind, make
):
    stored = [
        make(at(0), NAN, deleted=True),
        make(at(1), None),
        make(at(2), volume=None),
    ]
    submitted = [
        make(at(0), 5),
        make(at(0), NAN),
        make(at(1), None),
        make(at(2), volume=NAN),
    ]
    check(
        f"reconcile_{kind}s",
        "submitted applied pending absent oldest_pending",
        [(4, 2, 2, 1, at(2))],
        **{
            f"stored_{kind}s": stored,
            f"{kind}_feed": feed(*submitted, make(at(3)), make(None)),
        },
    )


def test_only_rejected_batch_stays_pending_after_ingest(check):
    rejected = [bar(at(1), batch_id=9), bar(None, batch_id=9)]
    check(
        "reconcile_ingest",
        "kind submitted applied pending",
        [("bar", 2, 1, 1), ("tick", 1, 1, 0)],
        bar_feed=feed(bar(at(0), NAN), *rejected),
        tick_feed=feed(tick(at(0), 1), tick(at(0), 2)),
    )


def test_bar_audit_compares_only_finite_values(check):
    bars = [
        bar(at(0), volume=0),
        bar(at(60), high_price=NAN, open_price=99),
        bar(at(120), high_price=9),
        bar(at(181), low_price=0, turnover=-1),
        bar(at(240), -1, deleted=None),
    ]
    expected = [
        (at(60), "missing_value"),
        (at(120), "high_below_low"),
        (at(120), "outside_range"),
    ]
    expected += [
        (at(181), rule)
        for rule in ("price_not_positive", "negative_activity", "off_grid")
    ]
    check("audit_bars", "datetime problem", expected, stored_bars=bars)


def test_tick_audit_treats_zero_price_as_missing(check):
    def make_quote(minute: int, **changes) -> dict:
        book = dict.fromkeys(BOOK_PRICE_COLUMNS, 0) | {
            "bid_price_1": 10,
            "ask_price_1": 10,
        }
        return tick(at(minute), **book | changes)

    ticks = [
        make_quote(0, limit_up=0, last_price=50, bid_price_3=70),
        make_quote(1, last_price=0),
        make_quote(2, bid_price_1=11),
        make_quote(3, ask_price_2=10),
        make_quote(4, last_price=10.5),
        make_quote(5, ask_volume_5=-1),
    ]
    rules = [
        "no_price",
        "crossed_book",
        "unordered_book",
        "outside_limits",
        "negative_size",
    ]
    expected = [(at(minute), rule) for minute, rule in enumerate(rules, 1)]
    check("audit_ticks", "datetime problem", expected, stored_ticks=ticks)


def test_bar_gap_spans_holiday(check):
    times = [at(0), at(1.5), at(1, day=3), at(3, day=3)]
    check(
        "bar_gaps",
        "gap_start gap_end missing_bars",
        [(at(1), at(0, day=3), 3), (at(2, day=3), at(2, day=3), 1)],
        stored_bars=[*map(minute_bar, times), minute_bar(at(2, day=3), deleted=True)],
        trading_sessions=[
            session(1, at(0), at(3)),
            session(3, at(0, day=3), at(9, day=3)),
        ],
    )


def test_tick_at_session_close_is_off_session(check):
    times = [at(0) - MICROSECOND, at(0), at(5), at(10) - MICROSECOND, at(10), at(30)]
    check(
        "off_session_ticks",
        "datetime previous_close next_open",
        [(times[0], None, at(0)), (at(10), at(10), at(20)), (at(30), at(30), None)],
        stored_ticks=map(tick, times),
        trading_sessions=[
            session(1, at(a), at(b)) for a, b in [(0, 5), (5, 10), (20, 30)]
        ],
    )


def test_tick_is_counted_in_every_overlapping_minute_bar(check):
    check(
        "check_bars_against_ticks",
        "datetime tick_count tick_low tick_high ticks_outside",
        [(at(0), 2, 10, 12, 1), (at(0.5), 2, 9, 12, 0)],
        stored_bars=[
            minute_bar(at(0)),
            minute_bar(at(0.5), 9, high_price=12),
            minute_bar(at(5)),
        ],
        stored_ticks=[
            tick(at(0), 10),
            tick(at(0.25), 0),
            tick(at(0.5), 12),
            tick(at(1), 9),
        ],
    )


@PARAMETRIZE_KINDS
def test_as_of_load_applies_delete_at_same_seq_and_ignores_later_saves(
    check, kind, make
):
    check(
        f"load_{kind}s_as_of",
        "request_id datetime version_seq volume",
        [(0, at(0), None, 5), (1, at(0), 1, 6), (3, at(1), 3, 8), (4, at(1), 4, NAN)],
        load_requests=[make_request(n, kind, n, (at(0), at(1))) for n in range(5)],
        delete_requests=[make_request(1, kind, 2)],
        **{
            f"stored_{kind}s": [make(at(0), 5), make(at(1), deleted=None)],
            f"{kind}_feed": feed(
                make(at(0), 6), make(at(1), 7), make(at(1), 8), make(at(1), NAN)
            ),
        },
    )


def test_deletes_at_same_seq_attribute_rows_to_lowest_request_id(check):
    check(
        "journal_delete_counts",
        "request_id deleted_count",
        [(7, 2), (8, 0), (1, 1), (2, 0)],
        stored_bars=[bar(at(0)), bar(at(9), deleted=True)],
        bar_feed=feed(bar(at(0)), bar(at(1)), bar(at(1))),
        delete_requests=[
            make_request(n, "bar", seq) for n, seq in [(8, 2), (7, 2), (1, 3)]
        ]
        + [make_request(2, "tick", 3)],
    )


def test_request_coverage_reports_each_status(check):
    ranges = [
        (at(1), at(0)),
        (at(1), at(1)),
        (at(0), at(2) + MICROSECOND),
        (at(0), at(2)),
    ]
    requests = [
        make_request(n, "bar", 0, time_range) for n, time_range in enumerate(ranges)
    ]
    requests += [
        make_request(4, "tick", 0, ranges[3]),
        make_request(5, "bar", 0, ranges[3], symbol="s1"),
    ]
    statuses = [
        ("invalid", 0, 0),
        ("empty", 0, 1),
        ("partial", 2, 1),
        ("covered", 2, 1),
    ]
    statuses += [("deleted", 0, 1), ("unknown", 0, 0)]
    check(
        "request_coverage",
        "request_id status live_rows hidden_rows",
        [(n, *status) for n, status in enumerate(statuses)],
        stored_bars=[bar(at(0)), bar(at(1), deleted=None), bar(at(2))],
        stored_ticks=[tick(at(1), deleted=True)],
        load_requests=requests,
    )


def test_reverting_to_earlier_values_creates_new_revision(check):
    check(
        "bar_revision_history",
        "revision from_seq to_seq volume",
        [(1, None, 2, NAN), (2, 2, 4, None), (3, 4, None, NAN)],
        stored_bars=[bar(at(0), NAN)],
        bar_feed=feed(*(bar(at(0), value) for value in (NAN, None, None, NAN))),
    )


def test_bar_save_changes_reports_each_change_type(check):
    check(
        "bar_save_changes",
        "seq change_type changed_measures old_close new_close",
        [(1, "unchanged", 0, NAN, NAN), (2, "update", 1, None, NAN)]
        + [(3, "revive", 0, 10, 10), (4, "insert", None, None, 10)],
        stored_bars=[
            bar(at(0), NAN),
            bar(at(1), close_price=None),
            bar(at(2), deleted=None),
        ],
        bar_feed=feed(
            bar(at(0), NAN), bar(at(1), close_price=NAN), bar(at(2)), bar(at(3))
        ),
    )


def test_gateways_are_compared_on_latest_values_and_first_arrival(check):
    rows = [
        ("a", 0, 1),
        ("B", 0, NAN),
        ("a", 0, NAN),
        ("B", 1, None),
        ("a", 1, NAN),
        (None, 1, 1),
    ]
    check(
        "compare_gateways",
        "gateway_a gateway_b shared_keys equal_keys equal_closes a_first",
        [("B", "a", 2, 1, 2, 1)],
        bar_feed=feed(
            *(bar(at(m), volume=v, gateway_name=name) for name, m, v in rows)
        ),
    )


def test_tick_collisions_ignore_local_time_and_distinguish_empty_name_from_null(check):
    resent = [tick(at(0)), tick(at(0), local_time=at(1), gateway_name="other")]
    check(
        "tick_collisions",
        "datetime row_count content_count call_count winning_seq winning_price",
        [(at(1), 3, 2, 1, 5, 10)],
        tick_feed=feed(
            *resent, *(tick(at(1), name=name, batch_id=9) for name in (None, "", None))
        ),
    )


def test_tick_at_high_watermark_is_not_late(check):
    check(
        "tick_lateness",
        "row_count late_rows earlier_day_rows max_late_micros",
        [(5, 2, 1, 66 * 60_000_000)],
        tick_feed=feed(*(tick(at(minute)) for minute in (5, 5, -61, -60, 6)))[::-1],
    )


def test_backfill_lag_counts_distinct_live_timestamps_of_peer_series(check):
    offsets = {"A": (0, 60, 120), "B": (0, 60), "C": (0,)}
    bars = [
        bar(at(m), symbol=symbol)
        for symbol, minutes in offsets.items()
        for m in minutes
    ]
    check(
        "backfill_plan",
        "symbol last_datetime target_datetime times_behind",
        [("B", at(60), at(120), 1), ("C", at(0), at(120), 2)],
        stored_bars=[*bars, bar(at(999), deleted=True), minute_bar(at(999))],
    )


def test_contract_roll_without_previous_close_skips_adjustment(check):
    contracts = [
        (1, "q2401", 10, 5),
        (1, "q2402", 11, 5),
        (2, "q2401", 8, 4),
        (2, "q2402", 12, 6),
    ]
    contracts += [(3, "q2403", 50, 1)]
    check(
        "continuous_contracts",
        "trading_day symbol rolled adjusted_close",
        [
            (july(1), "q2401", False, 15),
            (july(2), "q2402", True, 12),
            (july(3), "q2403", True, 50),
        ],
        stored_bars=[
            daily_bar(d, p, symbol=s, open_interest=n) for d, s, p, n in contracts
        ],
    )


def test_close_is_forward_filled_even_from_non_trading_day(check):
    check(
        "aligned_daily_closes",
        "trading_day close_price source_day carried",
        [(july(2), 7, july(2), False), (july(3), 7, july(2), True)]
        + [(july(5), 8, july(4), True), (july(6), 9, july(6), False)],
        stored_bars=[
            daily_bar(2, 7),
            daily_bar(3, NAN),
            daily_bar(4, 8),
            daily_bar(6, 9),
        ],
        trading_sessions=[session(d, at(0, d), at(9, d)) for d in (1, 2, 3, 5, 6, 7)],
    )


def test_evening_session_belongs_to_next_trading_day(check):
    evening = minute_bar(at(720), 5, volume=NAN)
    morning = minute_bar(at(0, 2), 7, open_interest=None)
    check(
        "daily_bars_by_session",
        "trading_day volume turnover open_interest open_price low_price close_price minute_bars",
        [(july(2), 7, 12, None, 5, 5, 7, 2)],
        stored_bars=[evening, minute_bar(at(730), 1), morning],
        trading_sessions=[session(2, at(720), at(730)), session(2, at(0, 2), at(9, 2))],
    )


def test_quote_is_weighted_by_time_to_next_quote_capped_at_one_minute(check):
    check(
        "daily_liquidity",
        "utc_day quote_count covered_micros spread_bps bid_depth ask_depth",
        [
            (july(1), 3, 90_000_000, 2000 / 3, 140 / 3, 50),
            (july(2), 1, 0, None, None, None),
        ],
        stored_ticks=[
            tick(at(0), bid_price_1=9, ask_price_1=11, bid_volume_2=-4),
            tick(at(0.25), bid_price_1=11),
            *map(tick, (at(0.5), at(30), at(0, day=2))),
        ],
    )


def test_quote_at_bar_close_excludes_tick_at_bar_end(check):
    check(
        "quote_at_bar_close",
        "datetime quote_time quote_age_micros bid_price_1",
        [(at(-1), None, None, None), (at(0), at(0), 60_000_000, 1)]
        + [(at(2), at(1), 120_000_000, NAN)],
        stored_bars=map(minute_bar, (at(-1), at(0), at(2))),
        stored_ticks=[tick(at(0), 1), tick(at(1), NAN), tick(at(2), deleted=True)],
    )


def test_minute_volume_sums_increases_in_cumulative_volume(check):
    trades = [(0, 5, 100), (0.25, 0, 900), (0.5, 7, 104), (1, 6, NAN), (1.25, 4, 110)]
    trades += [(1.5, 5, 2), (1.75, -3, 3)]
    check(
        "ticks_to_minute_bars",
        "datetime volume open_price high_price low_price close_price",
        [(at(0), 4, 5, 7, 5, 7), (at(1), 7, 6, 6, -3, -3)],
        stored_ticks=[
            tick(at(minute), price, volume=total) for minute, price, total in trades
        ],
    )


def test_hourly_resample_window_is_end_exclusive(check):
    bars = [minute_bar(at(0), 3, volume=NAN), minute_bar(at(30), 99, low_price=NAN)]
    check(
        "resample_hourly_bars",
        "datetime volume open_price high_price close_price",
        [(at(0), 5, 3, 5, 5), (at(60), 8, 8, 8, 8)],
        stored_bars=[
            *bars,
            minute_bar(at(59), 5),
            minute_bar(at(60), 8),
            bar(at(0), 77),
        ],
    )


def test_weekly_resample_window_starts_on_monday_in_exchange_time_zone(check):
    check(
        "resample_weekly_bars",
        "datetime volume open_price close_price",
        [(datetime(2024, 6, 30, 16), 7, 3, 4), (datetime(2024, 7, 7, 16), 5, 5, 5)],
        stored_bars=[daily_bar(2, 3), daily_bar(7, 4), daily_bar(8, 5)],
    )
