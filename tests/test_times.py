"""Timestamp arithmetic matches Python's regardless of the Spark session time zone."""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from quotelake import BARS
from quotelake.functions import text, times
from tests.support import make_df, collect_rows, settings

HALF_HOURS = [
    datetime(2024, 1, 1, 0, 0, 0, 1) + timedelta(minutes=30 * n)
    for n in range(48 * 366)
]
TIMESTAMPS = [
    *HALF_HOURS,
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(1880, 1, 1),
]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
@pytest.mark.parametrize(
    "zone", ["Asia/Shanghai", "America/New_York", "Australia/Lord_Howe"]
)
def test_conversions_match_zoneinfo(spark, session_zone, zone):
    def build_expected_row(ts: datetime) -> tuple:
        local_ts = ts.replace(tzinfo=UTC).astimezone(ZoneInfo(zone))
        return (
            local_ts.replace(tzinfo=None),
            local_ts.isoformat(timespec="microseconds"),
            ts.replace(tzinfo=ZoneInfo(zone)).astimezone(UTC).replace(tzinfo=None),
            ts.replace(minute=0, second=0, microsecond=0),
            ts.date().replace(day=1),
        )

    with settings(spark, {"spark.sql.session.timeZone": session_zone}):
        result_df = make_df(
            spark, "datetime timestamp_ntz", ({"datetime": ts} for ts in TIMESTAMPS)
        ).select(
            times.to_wall_clock("datetime", zone).alias("on_clock"),
            text.format_time("datetime", zone).alias("text"),
            times.from_wall_clock("datetime", zone).alias("utc"),
            times.floor_time("datetime", times.HOUR).alias("hour"),
            BARS.period().alias("period"),
        )
        assert collect_rows(result_df) == [build_expected_row(ts) for ts in TIMESTAMPS]


def test_is_known_zone_accepts_only_time_zones_supported_by_spark(spark):
    zone_names = ["Europe/London", "EST", "UTC", "Nowhere/Special", "", None]
    valid_df = make_df(
        spark, "zone string", ({"zone": name} for name in zone_names)
    ).filter(times.is_known_zone("zone"))
    noon = times.time_literal(datetime(2024, 7, 1, 12))
    local_times = collect_rows(
        valid_df.select(times.to_wall_clock(noon, valid_df.zone).alias("clock"))
    )
    assert [local_ts.hour for (local_ts,) in local_times] == [13, 7, 12]


@pytest.mark.parametrize(
    ("bound", "utc"),
    [
        (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 7, 30)),
        (datetime(2024, 11, 3, 1, 30), datetime(2024, 11, 3, 5, 30)),
        (datetime(2024, 11, 3, 1, 30, tzinfo=UTC), datetime(2024, 11, 3, 1, 30)),
        (datetime.max, datetime.max),
    ],
)
def test_bound_to_utc_handles_daylight_saving_time(bound, utc):
    assert times.bound_to_utc(bound, "America/New_York") == utc
