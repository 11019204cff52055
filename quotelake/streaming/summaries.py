"""Exact incremental aggregates over a tick stream with late and duplicate rows.

Distinguishing a duplicate from a late row requires tracking every key ever seen. Streaming state
without a watermark would keep all of them on the executors indefinitely. Each summary instead stores
them in a ledger table partitioned by day, and each micro-batch reads only the affected partitions.
"""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    add_micros,
    floor_time,
    micros_between,
)
from quotelake.functions.values import is_quoted
from quotelake.operators.candles import tick_ohlc_aggs
from quotelake.operators.joins import skew_aware_join
from quotelake.operators.overview import (
    EXTENT_TYPES,
    merged_extent_aggs,
    extent_aggs,
    sum_aggs,
)
from quotelake.operators.records import drop_null_keys, latest_per_key, union_all
from quotelake.schema import (
    BAR_PRICE_COLUMNS,
    INSTRUMENT_COLUMNS,
    INSTRUMENT_TYPES,
    TICKS,
    TableSpec,
)
from quotelake.sources.keyed_table import KeyedTable, Snapshot
from quotelake.streaming import sink

_TICK_KEYS = TableSpec(key_types=TICKS.key_types, value_types={}, period_unit="day")


class LiveSummary(ABC):
    """Base class that maintains a ledger, a summary table and a stream checkpoint under ``base_path``.

    Each summary row records the last ledger batch merged into it. If the job stops between the two
    writes, the next micro-batch therefore merges exactly the batches that are still missing.
    """

    ledger_spec: ClassVar[TableSpec] = _TICK_KEYS
    ledger_order: ClassVar[str | None] = None
    summary_spec: ClassVar[TableSpec]

    def __init__(self, spark: SparkSession, base_path: str):
        self._checkpoint = f"{base_path}/checkpoint"
        self.ledger = KeyedTable(spark, f"{base_path}/ledger", self.ledger_spec)
        self.summary = KeyedTable(
            spark,
            f"{base_path}/summary",
            self.summary_spec.with_values(as_of_batch="bigint"),
        )

    def follow(
        self, feed_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that updates the summary. See ``sink.start`` for trigger options."""
        return sink.start(
            self._entries(feed_df), self._fold_in, self._checkpoint, trigger_interval
        )

    def add(self, ticks_df: DataFrame) -> None:
        """Merge a batch of ticks, such as a historical backfill. The stream must not be running."""
        self._fold_in(self._entries(ticks_df))

    def rows(self) -> DataFrame:
        """Return the summary as of the last completed micro-batch."""
        return self.summary.rows().select(self.summary_spec.columns)

    def compact(self) -> None:
        """Compact the small files written by micro-batches. Safe to call while the stream runs."""
        self.ledger.compact()
        self.summary.compact()

    def _entries(self, feed_df: DataFrame) -> DataFrame:
        """Convert feed rows to ledger entries."""
        return drop_null_keys(feed_df, TICKS).select(self.ledger_spec.columns)

    @abstractmethod
    def _revise(self, changes: Snapshot, ledger: Snapshot) -> DataFrame:
        """Return the summary rows to upsert after ``changes`` have been written to ``ledger``."""

    def _fold_in(self, entries_df: DataFrame) -> None:
        self.ledger.upsert_unseen(entries_df, self.ledger_order)
        ledger = self.ledger.snapshot()
        changes = ledger.changes_since(
            self.summary.snapshot().last_stamp("as_of_batch")
        )
        if changes.parts:
            updates_df = self._revise(changes, ledger)
            self.summary.upsert(
                updates_df.withColumn("as_of_batch", lit(ledger.version))
            )

    def _added_to_summary(
        self, increments_df: DataFrame, *merge_aggs: Column
    ) -> DataFrame:
        """Merge ``increments_df`` with the existing summary rows that have the same keys."""
        return (
            union_all([increments_df.withColumn("gained", lit(True)), self.rows()])
            .groupBy(self.summary_spec.key)
            .agg(*merge_aggs, bool_or("gained").alias("gained"))
            .filter("gained")
        )


class TickOverview(LiveSummary):
    """Distinct tick timestamp count, with the first and last timestamp, for each instrument."""

    summary_spec = TableSpec(key_types=INSTRUMENT_TYPES, value_types=EXTENT_TYPES)

    def _revise(self, changes: Snapshot, ledger: Snapshot) -> DataFrame:
        increments_df = changes.rows().groupBy(INSTRUMENT_COLUMNS).agg(*extent_aggs())
        return self._added_to_summary(increments_df, *merged_extent_aggs())


class GatewayHealth(LiveSummary):
    """Row counts, missing-field counts and latency metrics per gateway and UTC hour."""

    _COUNTED = {
        "row_count": "true",
        "untagged_rows": "untagged",
        "untimed_rows": "delay IS NULL",
        "slow_rows": f"delay > {SECOND}",
        "early_rows": "delay < 0",
    }
    ledger_spec = TableSpec(
        key_types={"datetime": "timestamp_ntz", "seq": "bigint"},
        value_types={
            "gateway_name": "string",
            "untagged": "boolean",
            "delay": "bigint",
        },
        period_unit="day",
    )
    summary_spec = TableSpec(
        key_types={"gateway_name": "string", "hour_start": "timestamp_ntz"},
        value_types=dict.fromkeys([*_COUNTED, "max_delay_micros"], "bigint"),
    )

    def _entries(self, feed_df: DataFrame) -> DataFrame:
        return feed_df.filter("datetime IS NOT NULL").select(
            "datetime",
            "seq",
            expr("coalesce(gateway_name, 'unknown') AS gateway_name"),
            expr("symbol IS NULL OR exchange IS NULL AS untagged"),
            micros_between("datetime", "local_time").alias("delay"),
        )

    def _revise(self, changes: Snapshot, ledger: Snapshot) -> DataFrame:
        counts = (
            count_if(expr(predicate)).alias(name)
            for name, predicate in self._COUNTED.items()
        )
        increments_df = (
            changes.rows()
            .groupBy("gateway_name", floor_time("datetime", HOUR).alias("hour_start"))
            .agg(*counts, F.max("delay").alias("max_delay_micros"))
        )
        max_delay = F.max("max_delay_micros").alias("max_delay_micros")
        return self._added_to_summary(
            increments_df, *sum_aggs(*self._COUNTED), max_delay
        )


class MinuteBars(LiveSummary):
    """Minute bars built from the latest version of each tick, ignoring ticks without a price.

    A minute with a new or corrected tick is recomputed from the ledger, so retracted prices no longer
    affect it. A bar with no prices left is soft-deleted: ``tick_count`` becomes 0 and reads skip it.
    """

    ledger_spec = _TICK_KEYS.with_values(
        seq="bigint", last_price="double", volume="double"
    )
    ledger_order = "seq"
    summary_spec = TableSpec(
        key_types=TICKS.key_types,
        value_types={
            **dict.fromkeys(BAR_PRICE_COLUMNS, "double"),
            "tick_count": "bigint",
            "running_volume": "double",
        },
        period_unit="month",
    )

    def rows(self) -> DataFrame:
        return super().rows().filter("tick_count > 0")

    def _revise(self, changes: Snapshot, ledger: Snapshot) -> DataFrame:
        bar_key = [*INSTRUMENT_COLUMNS, "minute"]
        minute = floor_time("datetime", MINUTE)
        affected_days = ledger.in_periods(changes.periods)
        if affected_days.parts == changes.parts:
            # These are the first ticks in their day partitions, so there are no earlier ones to look up.
            ticks_df = changes.rows().withColumn("minute", minute)
        else:
            changed_keys_df = (
                changes.written_rows()
                .select(*INSTRUMENT_COLUMNS, minute.alias("minute"))
                .distinct()
            )
            time_filter = changes.near_in_time(MINUTE, col("datetime").between)
            versions_df = (
                affected_days.written_rows()
                .filter(time_filter)
                .withColumn("minute", minute)
            )
            ticks_df = latest_per_key(
                skew_aware_join(versions_df, changed_keys_df, bar_key, "left_semi"),
                TICKS.key,
            )
        # Null out unpriced ticks instead of dropping them, so their minute stays in the result.
        masked_cols = {
            name: when(is_quoted("last_price"), col(name))
            for name in ("datetime", "last_price")
        }
        return (
            ticks_df.withColumns(masked_cols)
            .groupBy(bar_key)
            .agg(
                *tick_ohlc_aggs(),
                count("datetime").alias("tick_count"),
                max_by("volume", "datetime").alias("running_volume"),
            )
            .withColumnRenamed("minute", "datetime")
        )


class RecordingSpells(LiveSummary):
    """Per-instrument sessions in which no gap between ticks exceeds ``LONGEST_SILENCE``.

    New ticks are merged with nearby stored sessions. If a session's start moves earlier or it merges
    into the previous session, its old row is soft-deleted: ``tick_count`` becomes 0 and reads skip it.
    """

    LONGEST_SILENCE = 300 * SECOND

    summary_spec = TableSpec(
        key_types=INSTRUMENT_TYPES | {"spell_start": "timestamp_ntz"},
        value_types={"spell_end": "timestamp_ntz", "tick_count": "bigint"},
        period_unit="month",
        time="spell_start",
    )

    def rows(self) -> DataFrame:
        return super().rows().filter("tick_count > 0")

    def _revise(self, changes: Snapshot, ledger: Snapshot) -> DataFrame:
        max_gap = self.LONGEST_SILENCE
        ticks_df = changes.rows()
        # Ticks in the same max_gap bucket always share a session. Pre-aggregating leaves a few hundred
        # intervals per instrument per day, regardless of tick count, which bounds the window below.
        new_intervals_df = ticks_df.groupBy(
            *INSTRUMENT_COLUMNS, floor_time("datetime", max_gap).alias("step")
        ).agg(
            F.min("datetime").alias("spell_start"),
            F.max("datetime").alias("spell_end"),
            count("*").alias("tick_count"),
        )
        bounds_df = ticks_df.groupBy(INSTRUMENT_COLUMNS).agg(
            add_micros(F.min("datetime"), -max_gap).alias("reach_start"),
            add_micros(F.max("datetime"), max_gap).alias("reach_end"),
        )
        sessions_df = self.summary.snapshot().rows(
            changes.near_in_time(max_gap, _may_overlap)
        )
        overlapping_df = skew_aware_join(
            sessions_df.filter("tick_count > 0"), bounds_df, INSTRUMENT_COLUMNS
        ).filter("spell_end >= reach_start AND spell_start <= reach_end")

        window = Window.partitionBy(INSTRUMENT_COLUMNS).orderBy("spell_start")
        prev_max_end = F.max("spell_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        continues_session = micros_between(prev_max_end, "spell_start") <= max_gap
        intervals_df = (
            union_all([new_intervals_df, overlapping_df])
            .withColumn(
                "opens", when(continues_session, None).otherwise(col("spell_start"))
            )
            .withColumn("joined_start", F.max("opens").over(window))
        )
        # Each interval counts towards its merged session; a stored one also clears its old row.
        start_keys = array("joined_start", when(isnull("step"), col("spell_start")))
        is_merged_start = col("start") == col("joined_start")
        return (
            intervals_df.withColumn("start", explode(array_distinct(start_keys)))
            .filter("start IS NOT NULL")
            .groupBy(*INSTRUMENT_COLUMNS, "start")
            .agg(
                F.max(when(is_merged_start, col("spell_end"))).alias("spell_end"),
                F.sum(when(is_merged_start, col("tick_count")).otherwise(0)).alias(
                    "tick_count"
                ),
            )
            .withColumnRenamed("start", "spell_start")
        )


def _may_overlap(start: Column, end: Column) -> Column:
    """Return a predicate for sessions that may overlap the range from ``start`` to ``end``.

    A session's end only increases or is set to null, so if one version matches, later ones do too.
    """
    return (col("spell_start") <= end) & (
        isnull("spell_end") | (col("spell_end") >= start)
    )
