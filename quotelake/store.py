"""The market-data store: a bar table and a tick table in one folder."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, least, lit

from quotelake.functions.times import DEFAULT_ZONE, bound_to_utc, to_calendar_date
from quotelake.operators import history, overview, reconcile, records, validation
from quotelake.operators.joins import skew_aware_join
from quotelake.schema import BARS, TICKS, RecordType, TableSpec
from quotelake.sources.bar_files import BAD_LINES, parse_lines
from quotelake.sources.keyed_table import RowSelector, KeyedTable, Snapshot
from quotelake.sources.tick_messages import BAD_MESSAGES, parse_messages
from quotelake.workspace import checkpoint, materialize_if_large, run_concurrently

_SEQ_COLUMNS = ("seq", "highest_seq")


class MarketTable:
    """A store's bar or tick table.

    Rows are keyed by series and ``datetime``, and the latest save overwrites the entire row. Rows
    are soft-deleted; saving a deleted key restores it. Every write is atomic and visible as soon as
    it returns. Naive timestamps are UTC in both input and output.

    Feed rows are ordered by ``seq``. Whether they arrive as calls or as a stream, they apply only
    if their ``seq`` exceeds the key's high-water mark. A replay therefore never undoes a later feed
    row, save or delete.
    """

    def __init__(self, store: "MarketStore", record: RecordType):
        self.store = store
        self.record = record
        spec = record.with_values(deleted="boolean", seq="bigint", highest_seq="bigint")
        self.table = store.table(
            f"{record.kind}s", replace(spec, high_water="highest_seq")
        )

    def save(
        self, df: DataFrame, order_by: str | None = None, wall_clock: bool = False
    ) -> bool:
        """Upsert one batch, which may span multiple series and times, and return ``True``.

        Duplicate keys resolve to the row with the highest ``order_by``. With ``wall_clock``, naive
        timestamps are interpreted in the database time zone. A null key, a tie between different
        rows or an unknown code raises ``ValueError`` before anything is written.
        """
        record = self.record
        zone = self.store.zone if wall_clock else None
        df = records.conform_to_schema(
            df, record, zone=zone, keep=[order_by] if order_by else []
        )
        # Checkpoint so the rows written are the rows validated, even if the source changes.
        df = checkpoint(df)
        run_concurrently(
            self.store.spark,
            lambda: validation.require_keys(df, record),
            lambda: validation.require_no_conflicting_ties(df, record, order_by),
        )
        self.put(records.latest_per_key(df, record.key, order_by or "datetime"))
        return True

    def save_calls(self, feed_df: DataFrame) -> DataFrame:
        """Upsert a feed of save calls, identified by ``batch_id``; the highest ``seq`` wins.

        A call with a null key is rejected entirely. Rejected calls are returned and also written to
        the store's ``rejected_<kind>_calls`` table.
        """
        feed_df = records.conform_to_schema(
            feed_df, self.record, keep=["seq", "batch_id"]
        )

        def save_accepted() -> None:
            self.apply_feed(
                records.mark_live(validation.filter_accepted_rows(feed_df, self.record))
            )

        return run_concurrently(
            self.store.spark, lambda: self.report_rejected(feed_df), save_accepted
        )[0]

    def apply_feed(self, df: DataFrame) -> None:
        """Upsert feed rows in any order. Rows must have non-null keys, ``deleted`` and ``seq``."""
        self.store.require_known_codes(df)
        self.table.upsert_unseen(
            df.withColumn("highest_seq", col("seq")), "highest_seq"
        )

    def report_rejected(self, feed_df: DataFrame) -> DataFrame:
        """Record and return the calls that contain a null key, with their missing key columns."""
        report = self.store.table(
            f"rejected_{self.record.kind}_calls", validation.REJECTED_CALLS
        )
        return (
            report.upsert(validation.find_rejected_calls(feed_df, self.record))
            .rows()
            .drop("period")
        )

    def put(self, df: DataFrame) -> None:
        """Upsert rows that are known to have unique, non-null keys, such as derived bars."""
        self.restore(records.mark_live(df))

    def put_if_absent(self, df: DataFrame) -> DataFrame:
        """Like ``put``, but skip existing keys, even if soft-deleted. Return the inserted rows."""
        df = materialize_if_large(df)
        self.store.require_known_codes(df)
        inserted = self.table.upsert_unseen(_with_null_seq(records.mark_live(df)))
        return inserted.rows().select(self.record.columns)

    def restore(self, df: DataFrame) -> None:
        """Upsert rows from a backup unchanged, including their ``deleted`` flags."""
        self.store.require_known_codes(records.live(df))
        self.table.upsert(_with_null_seq(df))

    def delete(self, **series: str) -> int:
        """Soft-delete all live rows of one series and return the number deleted."""
        predicate = records.matches_series(self.record, series)
        return self._hide(lambda df: df.filter(predicate), predicate).count()

    def delete_all(self, series: DataFrame) -> DataFrame:
        """Soft-delete all the given series in one write and return the deleted rows."""
        return self._hide(lambda df: self._of_any(df, series))

    def replace(self, df: DataFrame, order_by: str) -> "Replacement":
        """Soft-delete each series present in ``df`` and save ``df`` in its place.

        Both happen in one atomic write, so readers never see an empty series in between.
        """
        record = self.record
        df = records.conform_to_schema(df, record, keep=[order_by])
        validation.require_keys(df, record)
        new_df = checkpoint(
            records.latest_per_key(df, record.key, order_by).select(record.columns)
        )
        self.store.require_known_codes(new_df)
        selector, replaced_df = partial(self._of_any, series=new_df), None

        def compute_updates(snapshot: Snapshot) -> DataFrame:
            nonlocal replaced_df
            replaced_df = live_rows(snapshot, selector)
            deleted_df = records.mark_deleted(
                replaced_df.join(new_df, record.key, "left_anti")
            )
            return records.union_all([deleted_df, records.mark_live(new_df)])

        written_df = self.table.update(compute_updates, reads=selector).rows()
        return Replacement(replaced_df, written_df.filter("deleted"))

    def compact(self) -> set[date]:
        """Compact the batches of each modified period so that reads become plain scans."""
        return self.table.compact()

    def rows(
        self,
        periods: Collection[date] | None = None,
        read_once: bool = False,
        **derived: Column,
    ) -> DataFrame:
        """Return stored rows with ``deleted`` and ``period``, optionally limited to ``periods``.

        ``derived`` columns are computed at scan time, so a reader that needs only those avoids
        shuffling their source columns. Set ``read_once`` if the result is consumed only once, to
        skip the extra passes that make repeated reads cheap. It does not affect the rows returned.
        """
        snapshot = self.table.snapshot()
        pruned = snapshot if periods is None else snapshot.in_periods(periods)
        latest_df = pruned.rows(
            prepare=lambda df: df.withColumns(derived), read_once=read_once
        )
        return latest_df.drop(*_SEQ_COLUMNS)

    def live(self, read_once: bool = False) -> DataFrame:
        """Return the rows that are not soft-deleted. For ``read_once``, see ``rows``."""
        return records.live(self.rows(read_once=read_once)).select(self.record.columns)

    def load(self, start: datetime, end: datetime, **series: str) -> DataFrame:
        """Return one series' live rows from ``start`` to ``end``, both inclusive, oldest first.

        Naive bounds are interpreted in the database time zone.
        """
        record, zone = self.record, self.store.zone
        start = bound_to_utc(start, zone)
        end = bound_to_utc(end, zone)
        predicate = records.matches_series(record, series) & records.is_between(
            start, end
        )
        snapshot = self._covering(self.table.snapshot(), [(start.date(), end.date())])
        matched_df = records.live(snapshot.rows(predicate))
        return records.to_load_format(matched_df, record, zone).orderBy("datetime")

    def serve(
        self, requests_df: DataFrame, labels: DataFrame | None = None
    ) -> DataFrame:
        """Serve a DataFrame of load requests in one job; see ``operators.history``."""
        record, zone = self.record, self.store.zone
        ranges_df = history.get_valid_ranges(requests_df, record, zone)
        snapshot = self.table.snapshot()
        stored_periods = snapshot.periods or {date.max}
        earliest = lit(min(stored_periods))
        latest = lit(max(stored_periods))
        start, end = (
            least(greatest(to_calendar_date(n), earliest), latest)
            for n in ("start", "end")
        )
        date_ranges = ranges_df.groupBy(start).agg(F.max(end)).collect()
        return history.serve(
            self._covering(snapshot, date_ranges).rows(),
            requests_df,
            record,
            zone,
            labels,
        )

    def count(self, **series: str) -> int:
        """Return the number of live rows in one series."""
        df = self.table.snapshot().rows(records.matches_series(self.record, series))
        return records.live(df).count()

    def overview(self) -> DataFrame:
        """Return the live row count and first and last timestamps per series, sorted by series.

        If the store has known codes, a live series with an unknown code raises ``ValueError``.
        """
        overview_df = overview.overview(self.rows(), self.record, self.store.zone)
        self.store.require_known_codes(overview_df)
        return overview_df

    def reconcile(self, feed_df: DataFrame, order_by: str = "seq") -> DataFrame:
        """Report, per series, how much of a feed is already stored and how much is pending."""
        feed_df = records.drop_null_keys(
            records.conform_to_schema(feed_df, self.record, keep=[order_by]),
            self.record,
        )
        stored_df = self.rows(records.collect_periods(feed_df, self.record))
        return reconcile.reconcile(stored_df, feed_df, self.record, order_by)

    def _covering(
        self, snapshot: Snapshot, date_ranges: Collection[tuple[date, date]]
    ) -> Snapshot:
        """Prune the snapshot to the periods that overlap any of the given UTC date ranges."""
        date_ranges = [
            (self.record.period_of(start), end) for start, end in date_ranges
        ]
        periods = {
            p
            for p in snapshot.periods
            if any(start <= p <= end for start, end in date_ranges)
        }
        return snapshot.in_periods(periods)

    def _of_any(self, df: DataFrame, series: DataFrame) -> DataFrame:
        join_keys = self.record.series
        return skew_aware_join(
            df, series.select(join_keys).distinct(), join_keys, "left_semi"
        )

    def _hide(self, selector: RowSelector, where: Column | None = None) -> DataFrame:
        def build_tombstones(snapshot: Snapshot) -> DataFrame:
            return records.mark_deleted(live_rows(snapshot, selector, where))

        deleted = self.table.update(build_tombstones, reads=selector, row_by_row=True)
        return deleted.rows().select(self.record.columns)


def live_rows(
    snapshot: Snapshot, selector: RowSelector, where: Column | None = None
) -> DataFrame:
    """Return the live rows whose keys match ``selector``, pruning periods before a full read."""
    pruned = snapshot.holding(lambda df: selector(records.live(df)))
    return records.live(pruned.rows(where, selector))


def _with_null_seq(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(_SEQ_COLUMNS, lit(None).cast("bigint")))


class Replacement(NamedTuple):
    """The rows that were live before a replacement, and the subset it left soft-deleted."""

    replaced: DataFrame
    still_hidden: DataFrame


class MarketStore:
    """Open the store in ``root``, creating its tables if they do not exist.

    ``zone`` is the database time zone, used to interpret naive bounds and add local times to
    results. With ``known_codes``, built by ``validation.build_known_codes``, saves and overviews
    reject unknown exchanges and intervals; without it, any string is a valid code.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        zone: str = DEFAULT_ZONE,
        known_codes: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root
        self.zone = ZoneInfo(zone).key
        self.known_codes = known_codes
        self.bars = MarketTable(self, BARS)
        self.ticks = MarketTable(self, TICKS)

    def of(self, record: RecordType) -> MarketTable:
        """Return the table for ``BARS`` or ``TICKS``."""
        return {BARS.kind: self.bars, TICKS.kind: self.ticks}[record.kind]

    def table(self, name: str, spec: TableSpec) -> KeyedTable:
        """Open or create an additional table in the store's folder, such as a report."""
        return KeyedTable(self.spark, f"{self.root}/{name}", spec)

    def require_known_codes(self, df: DataFrame) -> None:
        """Raise ``ValueError`` if the store has known codes and a row uses an unknown one."""
        if self.known_codes is not None:
            validation.require_known_codes(df, self.known_codes)

    def import_bar_lines(
        self, lines_df: DataFrame, order: Sequence[str] = ("line_id",)
    ) -> DataFrame:
        """Upsert valid lines from history files, keeping the last in ``order`` for each key.

        Invalid lines are returned with a reason and also quarantined in ``bad_bar_lines``.
        """
        quarantine = self.table("bad_bar_lines", BAD_LINES)
        return self._import(
            parse_lines(lines_df, self.zone), order, self.bars, quarantine
        )

    def import_tick_messages(self, messages_df: DataFrame) -> DataFrame:
        """Upsert valid JSON messages, keeping the highest ``message_id`` for each key.

        Invalid messages are returned with a reason and also quarantined in ``bad_tick_messages``.
        """
        quarantine = self.table("bad_tick_messages", BAD_MESSAGES)
        parsed_df = parse_messages(messages_df, self.zone)
        return self._import(parsed_df, ["message_id"], self.ticks, quarantine)

    def _import(
        self,
        parsed_df: DataFrame,
        order: Sequence[str],
        target: MarketTable,
        quarantine: KeyedTable,
    ) -> DataFrame:
        parsed_df = checkpoint(parsed_df)
        valid_df = parsed_df.filter("reason IS NULL")
        invalid_df = parsed_df.filter("reason IS NOT NULL")
        quarantined, _ = run_concurrently(
            self.spark,
            lambda: quarantine.upsert(
                invalid_df.select(quarantine.spec.columns).distinct()
            ),
            lambda: target.put(
                records.first_per_key(valid_df, target.record.key, *map(desc, order))
            ),
        )
        return quarantined.rows().drop("period")
