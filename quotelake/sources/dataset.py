"""Read a directory of input tables: store snapshots, feeds, requests and calendars."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.records import drop_null_keys, live, filter_by_kind
from quotelake.operators.validation import build_known_codes
from quotelake.schema import BARS, TICKS, RecordType, to_ddl

# Metadata columns on each feed row: arrival sequence number, save call ID and source gateway.
FEED_TYPES = {"seq": "bigint", "batch_id": "bigint", "gateway_name": "string"}

_REQUEST_SCHEMA = (
    "request_id bigint, after_seq bigint, kind string, "
    "symbol string, exchange string, bar_interval string"
)

SCHEMAS = {
    "stored_bars": f"{to_ddl(BARS.types)}, deleted boolean",
    "stored_ticks": f"{to_ddl(TICKS.types)}, deleted boolean",
    "bar_feed": to_ddl(FEED_TYPES | BARS.types),
    "tick_feed": to_ddl(FEED_TYPES | TICKS.types),
    "load_requests": (
        f"{_REQUEST_SCHEMA}, start_time timestamp_ntz, end_time timestamp_ntz, utc_offset_minutes int"
    ),
    "delete_requests": _REQUEST_SCHEMA,
    "bar_lines": "line_id bigint, file_name string, raw_line string",
    "tick_messages": "message_id bigint, payload string",
    "symbol_renames": "rename_id bigint, exchange string, old_symbol string, new_symbol string",
    "exchange_codes": "exchange string, time_zone string",
    "interval_codes": "bar_interval string, step_seconds int",
    "trading_sessions": (
        "exchange string, trading_day date, open_time timestamp_ntz, close_time timestamp_ntz"
    ),
}


@dataclass(frozen=True)
class Dataset:
    """Reader for fixed-schema tables at ``<folder>/<name>.parquet`` (a file or a directory)."""

    spark: SparkSession
    folder: str

    def read(self, table_name: str) -> DataFrame:
        """Read one of the tables in ``SCHEMAS``."""
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def stream(self, table_name: str, bytes_per_batch: int = 64 << 30) -> DataFrame:
        """Read a table as a stream, processing any backlog in micro-batches of bounded size."""
        reader = self.spark.readStream.schema(SCHEMAS[table_name])
        # The streaming file source accepts a single file only through a glob pattern.
        glob_pattern = f"{self.folder}/{{{table_name}.parquet}}"
        return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(
            glob_pattern
        )

    def stored(self, record_type: RecordType) -> DataFrame:
        """Read the bar or tick snapshot taken before the feed, including its ``deleted`` flags."""
        return self.read(f"stored_{record_type.kind}s")

    def live(self, record_type: RecordType) -> DataFrame:
        """Read the stored rows that are not soft-deleted."""
        return live(self.stored(record_type)).drop("deleted")

    def feed(self, record_type: RecordType) -> DataFrame:
        """Read the rows submitted in save calls. Rows sharing a ``seq`` are duplicate deliveries."""
        return self.read(f"{record_type.kind}_feed")

    def keyed_feed(self, record_type: RecordType) -> DataFrame:
        """Read feed rows with no null key columns, regardless of other rows in their save call."""
        return drop_null_keys(self.feed(record_type), record_type)

    def known_codes(self) -> DataFrame:
        """Read the known exchange and interval codes in the format a store expects."""
        return build_known_codes(
            self.read("exchange_codes"), self.read("interval_codes")
        )

    def loads(self, record_type: RecordType) -> DataFrame:
        """Read the history load requests. See ``operators.history`` for their range semantics."""
        return filter_by_kind(self.read("load_requests"), record_type)

    def deletes(self, record_type: RecordType) -> DataFrame:
        """Read the delete requests. Each directly follows the feed rows up to its ``after_seq``."""
        return filter_by_kind(self.read("delete_requests"), record_type)

    def delete_stream(self, record_type: RecordType) -> DataFrame:
        """Read the delete requests as a stream."""
        return filter_by_kind(self.stream("delete_requests"), record_type)

    def feed_stream(self, record_type: RecordType) -> DataFrame:
        """Read the feed as a stream."""
        return self.stream(f"{record_type.kind}_feed")
