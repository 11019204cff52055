"""Schemas, keys and partitioning for the tables in a store."""

from calendar import monthrange
from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import Literal, Self

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc


def to_ddl(column_types: dict[str, str]) -> str:
    """Build a DDL schema string from a ``{name: SQL type}`` mapping."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())


@dataclass(frozen=True, kw_only=True)
class TableSpec:
    """A table with one row per key, partitioned by the UTC day or month of a key column.

    Without a ``period_unit`` all rows share one partition, which suits summaries and reports.
    If ``high_water`` names a column, compaction preserves its all-time maximum for each key.
    """

    key_types: dict[str, str]
    value_types: dict[str, str]
    period_unit: Literal["day", "month"] | None = None
    time: str = "datetime"
    high_water: str | None = None

    @property
    def key(self) -> list[str]:
        return list(self.key_types)

    @property
    def values(self) -> list[str]:
        return list(self.value_types)

    @property
    def types(self) -> dict[str, str]:
        return self.key_types | self.value_types

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def with_values(self, **value_types: str) -> Self:
        """Return a copy of this spec with additional value columns."""
        return replace(self, value_types=self.value_types | value_types)

    def period(self) -> Column:
        """Return the partition expression: the first day of each row's period."""
        if self.period_unit is None:
            return lit(date(1970, 1, 1))
        day = col(self.time).cast("date")
        return trunc(day, "month") if self.period_unit == "month" else day

    def period_of(self, day: date) -> date:
        """Return the partition value for a UTC date."""
        return day.replace(day=1) if self.period_unit == "month" else day

    def period_end(self, period: date) -> datetime:
        """Return the inclusive end timestamp of a partition, at microsecond precision."""
        if self.period_unit == "month":
            period = period.replace(day=monthrange(period.year, period.month)[1])
        return datetime.combine(period, datetime.max.time())


@dataclass(frozen=True, kw_only=True)
class RecordType(TableSpec):
    """A market data type, keyed by the string columns that identify a series plus ``datetime``."""

    kind: str

    @property
    def series(self) -> list[str]:
        return [name for name in self.key if name != self.time]

    @property
    def measures(self) -> list[str]:
        return [
            name for name, sql_type in self.value_types.items() if sql_type == "double"
        ]

    @property
    def times(self) -> list[str]:
        return [
            name for name, sql_type in self.types.items() if sql_type == "timestamp_ntz"
        ]

    def labelled_series(self) -> list[Column | str]:
        """Return the ``COMBINED_SERIES_COLUMNS`` projection for combined bar and tick reports."""
        interval = col("bar_interval") if "bar_interval" in self.series else lit("")
        return [
            lit(self.kind).alias("kind"),
            *INSTRUMENT_COLUMNS,
            interval.alias("bar_interval"),
        ]


INSTRUMENT_COLUMNS = ["symbol", "exchange"]
INSTRUMENT_TYPES = dict.fromkeys(INSTRUMENT_COLUMNS, "string")
COMBINED_SERIES_COLUMNS = ["kind", *INSTRUMENT_COLUMNS, "bar_interval"]

# Measure columns for bars and ticks, in schema order.
ACTIVITY_COLUMNS = ["volume", "turnover", "open_interest"]
BAR_PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]
LAST_TRADE_COLUMNS = ["last_price", "last_volume"]
DAY_PRICE_COLUMNS = [
    "limit_up",
    "limit_down",
    "open_price",
    "high_price",
    "low_price",
    "pre_close",
]
BOOK_LEVELS = range(1, 6)
BOOK_PRICE_COLUMNS = [
    f"{side}_price_{level}" for side in ("bid", "ask") for level in BOOK_LEVELS
]
BOOK_VOLUME_COLUMNS = [
    f"{side}_volume_{level}" for side in ("bid", "ask") for level in BOOK_LEVELS
]

BARS = RecordType(
    kind="bar",
    key_types={
        **INSTRUMENT_TYPES,
        "bar_interval": "string",
        "datetime": "timestamp_ntz",
    },
    value_types=dict.fromkeys(ACTIVITY_COLUMNS + BAR_PRICE_COLUMNS, "double"),
    period_unit="month",
)

TICKS = RecordType(
    kind="tick",
    key_types={**INSTRUMENT_TYPES, "datetime": "timestamp_ntz"},
    value_types={
        "name": "string",
        **dict.fromkeys(
            ACTIVITY_COLUMNS
            + LAST_TRADE_COLUMNS
            + DAY_PRICE_COLUMNS
            + BOOK_PRICE_COLUMNS
            + BOOK_VOLUME_COLUMNS,
            "double",
        ),
        "local_time": "timestamp_ntz",
    },
    period_unit="day",
)

RECORD_TYPES = (BARS, TICKS)
