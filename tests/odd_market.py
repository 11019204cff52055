"""Generate a small synthetic market dataset covering the edge cases the schemas allow.

It includes nulls, NaN and infinities, duplicates, skew from one hot series and one hot key,
timestamps around DST transitions, overlapping and empty sessions, and near-identical tags.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from quotelake.schema import BARS, BOOK_LEVELS, TICKS, RecordType
from tests.support import write_dataset

HOT_INSTRUMENT = ("qva2501", "XFA")
INSTRUMENTS = [
    HOT_INSTRUMENT,
    ("qva2502", "XFA"),
    ("qva2503", "XFA"),
    ("QVA2501", "XFA"),
    ("qva2501 ", "XFA"),
    ("qva2501\n", "XFA"),
    ("qva2501", "XNW"),
    ("007", "XNW"),
    ('A\'B,"C"', "XNW"),
    ("\U0001f600", "XBAD"),
    ("～", "XBAD"),
    ("", ""),
]
INTERVALS = ["1m", "1m", "1m", "1h", "1h", "d", "d", "1H"]
GATEWAYS = ["HIST1", "HIST2", "LIVE", "live", "unknown", "", None]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5]

# Times just before New York's DST gap and overlap (read as UTC and as local time) and a month end.
ANCHOR_TIMES = [
    datetime(2024, 3, 10, 1, 50),
    datetime(2024, 3, 10, 2, 50),
    datetime(2024, 10, 31, 23, 45),
    datetime(2024, 11, 3, 1, 20),
    datetime(2024, 11, 3, 5, 45),
]


class EdgeCaseMarketGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def write(self, folder: Path) -> str:
        stored_bars = self.stored(BARS, 1500)
        stored_ticks = self.stored(TICKS, 1500)
        feeds = {
            "bar": self.feed(BARS, stored_bars),
            "tick": self.feed(TICKS, stored_ticks),
        }
        return write_dataset(
            folder,
            stored_ticks=stored_ticks,
            bar_feed=feeds["bar"],
            tick_feed=feeds["tick"],
            load_requests=[
                request | self.bounds() for request in self.calls(feeds, 150)
            ],
            delete_requests=self.calls(feeds, 40),
            bar_lines=self.lines(stored_bars),
            symbol_renames=self.renames(),
            exchange_codes=[
                {"exchange": "XFA", "time_zone": "Asia/Shanghai"},
                {"exchange": "XNW", "time_zone": "America/New_York"},
                {"exchange": "XBAD", "time_zone": "Nowhere/Special"},
            ],
            interval_codes=[
                {"bar_interval": "1m", "step_seconds": 60},
                {"bar_interval": "1h", "step_seconds": 3600},
                {"bar_interval": "d", "step_seconds": 86400},
            ],
            trading_sessions=self.sessions(),
            stored_bars=stored_bars + self.unbroken_days(),
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def or_null(self, value, probability: float = 0.04):
        return None if self.chance(probability) else value

    def instrument(self) -> dict:
        symbol, exchange = (
            HOT_INSTRUMENT if self.chance(0.35) else self.random.choice(INSTRUMENTS)
        )
        return {"symbol": symbol, "exchange": exchange}

    def time(self, interval: str | None = None) -> datetime:
        anchor = self.random.choice(ANCHOR_TIMES)
        step = self.random.randrange(30)
        if interval == "d":
            return datetime(2024, 10, 15, self.random.choice([4, 16])) + timedelta(
                days=step
            )
        if interval == "1h":
            aligned_time = anchor.replace(minute=0) + timedelta(hours=step - 15)
        else:
            aligned_time = anchor + timedelta(minutes=step)
        if self.chance(0.9 if interval else 0.3):
            return aligned_time
        jitter_micros = self.random.choice(
            [1, -1, self.random.randrange(60) * 1_000_000]
        )
        return aligned_time + timedelta(microseconds=jitter_micros)

    def key(self, record_type: RecordType) -> dict:
        if record_type is TICKS:
            return self.instrument() | {"datetime": self.time()}
        interval = self.random.choice(INTERVALS)
        return self.instrument() | {
            "bar_interval": interval,
            "datetime": self.time(interval),
        }

    def values(self, record_type: RecordType, event_time: datetime) -> dict:
        randrange = self.random.randrange
        price = 100 + randrange(20) / 4
        values = {name: float(randrange(1, 50)) for name in record_type.measures}
        high = price + randrange(-1, 6)
        low = price - randrange(4)
        values |= {"open_price": price, "high_price": high, "low_price": low}
        if record_type is BARS:
            values["close_price"] = price + randrange(-2, 3) / 2
        else:
            spike = 3 ** randrange(1, 8) if self.chance(0.04) else 1
            values |= {
                "last_price": price * spike,
                "limit_up": 104.5,
                "limit_down": 100.25,
            }
            for level in BOOK_LEVELS:
                values[f"bid_price_{level}"] = price - level + 3 * self.chance(0.03)
                values[f"ask_price_{level}"] = price + level - self.chance(0.03)
        for name in values:
            if self.chance(0.04):
                values[name] = self.random.choice(EDGE_CASE_NUMBERS)
        if record_type is TICKS:
            delay = timedelta(
                microseconds=self.random.choice([-1, 0, 900, 1_000_000, 1_000_001])
            )
            values["name"] = self.random.choice(["first", "second", " ", "", None])
            values["local_time"] = self.or_null(event_time + delay, 0.2)
        return values

    def stored(self, record_type: RecordType, max_rows: int) -> list[dict]:
        unique_keys = {
            tuple(key.values()): key
            for key in (self.key(record_type) for _ in range(max_rows))
        }
        deleted_flags = [False] * 12 + [True, None]
        return [
            key
            | self.values(record_type, key["datetime"])
            | {
                "deleted": key["symbol"] == "QVA2501"
                or self.random.choice(deleted_flags)
            }
            for key in unique_keys.values()
        ]

    def unbroken_days(self) -> list[dict]:
        """Generate enough consecutive daily bars to correlate a few instruments' returns."""
        days = [datetime(2024, 9, day, 16) for day in range(1, 17)]
        return [
            dict(zip(BARS.key, (*instrument, "d", day)), deleted=False)
            | self.values(BARS, day)
            for instrument in INSTRUMENTS[:3]
            for day in days
        ]

    def feed(self, record_type: RecordType, stored_rows: list[dict]) -> list[dict]:
        hot_row = next(
            row
            for row in stored_rows
            if (row["symbol"], row["exchange"]) == HOT_INSTRUMENT
        )
        sent_rows, rows = [hot_row], []
        for i in range(900):
            template = self.random.choice(
                [
                    hot_row,
                    self.random.choice(stored_rows),
                    self.random.choice(sent_rows),
                ]
            )
            row = {name: template[name] for name in record_type.columns}
            if self.chance(0.35):
                row |= self.key(record_type)
            if self.chance(0.5):
                row |= self.values(record_type, row["datetime"])
            sent_rows.append(row)
            row = row | {
                name: self.or_null(row[name], 0.004) for name in record_type.key
            }
            row["seq"], row["batch_id"] = 7 * i - 100, i // 9
            row["gateway_name"] = self.random.choice(GATEWAYS)
            rows += [row] * (200 if i == 450 else 1 + self.chance(0.1))
        self.random.shuffle(rows)
        return rows

    def calls(self, feeds: dict[str, list[dict]], count: int) -> list[dict]:
        requests = []
        for request_id in self.random.sample(range(-50, 10_000), count):
            kind = self.random.choice(["bar", "bar", "tick"])
            request = {
                name: self.or_null(tag) for name, tag in self.instrument().items()
            } | {
                "kind": "Bar" if self.chance(0.03) else kind,
                "bar_interval": self.or_null(self.random.choice(INTERVALS)),
                "after_seq": self.random.choice(feeds[kind])["seq"] - self.chance(0.5),
            }
            if requests and self.chance(0.2):
                request = self.random.choice(requests)
            requests.append(request | {"request_id": request_id})
        return requests

    def bounds(self) -> dict:
        offset_minutes = self.random.choice([None, None, 0, -300, 345])
        utc_offset = timedelta(
            minutes=480 if offset_minutes is None else offset_minutes
        )
        start, end = sorted([self.time(), self.time()], reverse=self.chance(0.08))
        if self.chance(0.15):
            full_range = datetime(2000, 1, 1), datetime(2099, 1, 1)
            start, end = self.random.choice([(start, start), full_range])
        return {
            "start_time": self.or_null(start + utc_offset),
            "end_time": self.or_null(end + utc_offset),
            "utc_offset_minutes": offset_minutes,
        }

    def lines(self, bars: list[dict]) -> list[dict]:
        # Synthetic values used to corrupt CSV fields.
        corrupt_values = [
            "",
            "n/a",
            "inf",
            " 1",
            "1d",
            "1.2.3",
            "-2.5E+3",
            "NaN",
            "1,2",
        ]
        corrupt_values.append("2024-02-30 00:00:00")
        lines = ["symbol,exchange", "", None]
        for bar in self.random.choices(bars[:60], k=200):
            suffix, hours = self.random.choice(
                [("", 8), ("Z", 0), ("-03:30", -3.5), ("+08:00", 8)]
            )
            local_time = bar["datetime"] + timedelta(hours=hours)
            fields = [bar[tag] for tag in BARS.series]
            fields.append(local_time.isoformat(self.random.choice(" T")) + suffix)
            fields += [str(self.random.randrange(9000) / 8) for _ in BARS.measures]
            if self.chance(0.4):
                fields[self.random.randrange(len(fields))] = self.random.choice(
                    corrupt_values
                )
            lines.append(",".join(fields))
        return [
            {"line_id": 3 * i, "file_name": f"{i // 50}.csv", "raw_line": line}
            for i, line in enumerate(lines)
        ]

    def renames(self) -> list[dict]:
        symbol_chain = ["qva2502", *(f"step{n}" for n in range(9)), "qva2501"]
        renames = [
            ("XFA", old, new) for old, new in zip(symbol_chain, symbol_chain[1:])
        ]
        self.random.shuffle(renames)
        renames += [
            ("XFA", "qva2503", "withdrawn"),
            ("XFA", "qva2503", "qva2501"),
            ("XFA", "qva2503", "qva2503"),
            ("XFA", "qva2501 ", "qva2501"),
            ("XFA", "qva2501", None),
            (None, "qva2501", "nowhere"),
            ("XNW", "007", "loop"),
            ("XNW", "loop", "qva2501"),
            ("XNW", "qva2501", "loop"),
            ("XBAD", "\U0001f600", "new"),
            ("XBAD", "～", "new"),
        ]
        return [
            {
                "rename_id": 10 * i,
                "exchange": exchange,
                "old_symbol": old,
                "new_symbol": new,
            }
            for i, (exchange, old, new) in enumerate(renames)
        ]

    def sessions(self) -> list[dict]:
        sessions = {}
        for exchange in ["XFA"] * 30 + ["XNW"] * 6 + ["XBAD"] * 2:
            open_time = self.time()
            duration = timedelta(
                seconds=self.random.choice([-90, 0, 20, 180, 300, 420, 600])
            )
            sessions[exchange, open_time] = {
                "exchange": exchange,
                "trading_day": date(2024, 10, 14)
                + timedelta(days=self.random.randrange(32)),
                "open_time": open_time,
                "close_time": open_time
                + (timedelta(days=3) if exchange == "XBAD" else duration),
            }
        return list(sessions.values())
