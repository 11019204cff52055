"""Upserts on plain partitioned Parquet: append changed rows and read the latest row per key.

Overwriting partitions would rewrite a whole month for one corrected bar, break running readers and
lose rows if interrupted. Instead, each write adds a folder to every period partition it touches,
and files are immutable; ``sources.batches`` commits those folders atomically.
"""

import json
from collections.abc import Callable, Collection, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import date
from functools import cache, partial, reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set, desc, expr, lit, row_number

from quotelake.functions.times import add_micros, time_literal
from quotelake.operators.joins import skew_aware_join, anti_join_changes
from quotelake.operators.key_ranges import SEPARATE_TASKS_CONF, split_into_key_ranges
from quotelake.operators.records import latest_per_key
from quotelake.operators.versions import get_latest_versions
from quotelake.schema import TableSpec, to_ddl
from quotelake.session import clone_session
from quotelake.sizes import fits_broadcast, is_small, estimate_sort_tasks
from quotelake.sources.batches import Batches, is_compacted, part_folder
from quotelake.sources.folder import Folder
from quotelake.sources.incoming import IncomingBatch
from quotelake.workspace import checkpoint, run_concurrently

_LAYOUT_FOLDER = "_layout"
_LAYOUT_FILE = "table.json"
_MAX_WRITE_ATTEMPTS = 20
_MAX_CONCURRENT_COMPACTIONS = 4
# Each key range opens every file in its period. Above this many ranges, a shuffle is cheaper.
_MOST_KEY_RANGES = 128
# Listing up to this many folders is cheaper than running a job to prune them.
_FOLDER_COUNT_THRESHOLD = 32

RowSelector = Callable[[DataFrame], DataFrame]
RevisionFn = Callable[[DataFrame, "Snapshot"], DataFrame | None]


class WriteConflict(RuntimeError):
    """A write exhausted its retries due to conflicting concurrent writes. Nothing was committed."""


@dataclass(frozen=True)
class Snapshot:
    """A table, or a subset of it, as of batch ``version``. Each period is listed lazily."""

    table: "KeyedTable"
    version: int
    periods: frozenset[date]
    batches_of: Callable[[date], list[float]]

    @property
    def parts(self) -> dict[date, list[float]]:
        """The batch IDs of each non-empty period, oldest first."""
        return {
            period: ids for period in self.periods if (ids := self.batches_of(period))
        }

    def in_periods(self, periods: Collection[date]) -> "Snapshot":
        return replace(self, periods=self.periods.intersection(periods))

    def holding(self, selector: RowSelector) -> "Snapshot":
        """Prune to the periods with rows matching ``selector``, scanning only the columns it uses.

        Pruning is skipped for small or single-period snapshots.
        """
        if len(self.periods) < 2 or is_small(written_df := self.written_rows()):
            return self
        return self.in_periods(
            selector(written_df).agg(collect_set("period")).first()[0]
        )

    def changes_since(self, version: int) -> "Snapshot":
        """Return the changes committed after batch ``version``."""
        if not version:
            return self
        return self.table.changes(version, self.version).in_periods(self.periods)

    def rows(
        self,
        where: Column | None = None,
        prepare: RowSelector = lambda df: df,
        read_once: bool = False,
    ) -> DataFrame:
        """Return the latest row for each key, with its ``period``.

        ``where`` is pushed down to the scans. If it matches a row, it must match all later versions
        of that row, as any predicate on the key does. ``prepare`` may add columns or filter out
        entire keys before the shuffles that merge the versions. For ``read_once``, see
        ``get_latest_versions``.
        """
        parts, spec = self.parts, self.table.spec
        df = prepare(
            self._scan({p: ids for p, ids in parts.items() if len(ids) == 1}, where)
        )
        if changed := {p: ids for p, ids in parts.items() if len(ids) > 1}:
            key = ["period", *spec.key]
            base_df = prepare(
                self._scan({p: ids[:1] for p, ids in changed.items()}, where)
            )
            delta_df = prepare(
                self._scan({p: ids[1:] for p, ids in changed.items()}, where)
            )
            if any(len(ids) > 2 for ids in changed.values()):
                merged_df = get_latest_versions(
                    base_df, delta_df, key, spec.time, read_once
                )
            else:
                merged_df = anti_join_changes(
                    base_df, delta_df, key, spec.time
                ).unionByName(delta_df)
            df = df.unionByName(merged_df)
        return df.drop("batch")

    def written_rows(self) -> DataFrame:
        """Return a raw scan that may include superseded rows, which suffices for key lookups."""
        return self._scan(self.parts)

    def near_in_time(
        self, margin_micros: int, overlaps: Callable[[Column, Column], Column]
    ) -> Column:
        """Build a filter for other scans that ORs ``overlaps`` across each period's time range.

        Ranges are padded by ``margin_micros``. The bounds are literals, so Parquet can skip files.
        """
        time_col = self.table.spec.time
        bounds = add_micros(F.min(time_col), -margin_micros), add_micros(
            F.max(time_col), margin_micros
        )
        time_ranges = self.written_rows().groupBy("period").agg(*bounds).collect()
        # A longer disjunction would cost more to plan than it saves.
        groups = batched(sorted(time_ranges), len(time_ranges) // 16 + 1)
        predicates = (
            overlaps(time_literal(g[0][1]), time_literal(g[-1][2])) for g in groups
        )
        return reduce(or_, predicates, lit(False))

    def unseen(self, incoming: IncomingBatch) -> DataFrame:
        """Return all incoming rows for keys that are new or have a new maximum ``order_by``.

        Unless the data is small, the scan is limited to the incoming periods and to rows at or
        above the lowest incoming ``order_by``. For an in-order stream, Parquet statistics therefore
        skip nearly every file.
        """
        df, order_by = incoming.rows, incoming.order_by
        spec = self.table.spec
        order_expr = order_by or "0"
        if not self.periods:
            return df
        has_few_folders = self.version * len(self.periods) <= _FOLDER_COUNT_THRESHOLD
        if not (has_few_folders and is_small(df, stored_df := self.written_rows())):
            periods = incoming.figures.periods
            min_order = incoming.figures.lowest
            stored_df = (
                self.in_periods(periods)
                .written_rows()
                .filter(expr(order_expr) >= min_order)
            )
        if not is_small(df, stored_df):
            if stored_df.isEmpty():
                return df
            if fits_broadcast(
                keys_df := df.select(spec.key), incoming.figures.key_bytes
            ):
                stored_df = stored_df.join(broadcast(keys_df), spec.key, "left_semi")
        return skew_aware_join(
            df,
            _find_already_applied_keys(df, stored_df, spec.key, order_by),
            spec.key,
            "left_anti",
        )

    def last_stamp(self, column: str) -> int:
        """Return the latest value of a column that increases with each write, initially 0."""
        if not self.version:
            return 0
        last_updated = self.in_periods(self.changes_since(self.version - 1).periods)
        latest_parts = {period: ids[-1:] for period, ids in last_updated.parts.items()}
        return self._scan(latest_parts).agg(F.max(column)).first()[0]

    def _scan(
        self, parts: Mapping[date, list[float]], where: Column | None = None
    ) -> DataFrame:
        table = self.table
        folders = [
            f"{table.path}/{part_folder(p, n)}" for p, ids in parts.items() for n in ids
        ]
        schema = f"{to_ddl(table.spec.types)}, period date, batch double"
        df = (
            table.spark.read.schema(schema)
            .option("basePath", table.path)
            .parquet(*folders)
        )
        # The limit tells the optimizer that there is nothing to scan.
        df = df if folders else df.limit(0)
        return df if where is None else df.filter(where)


class KeyedTable:
    """A table with one row per key, created on open if it does not exist.

    Safe for concurrent use across threads and applications, provided the file system supports
    atomic folder renames. Each write takes rows with unique keys and returns the rows it committed.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, path)
        self._batches = Batches(self._folder)
        self._order = ["period", *spec.key]
        self.path = self._folder.path
        self._create_if_absent()

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current version, isolated from later writes."""
        return self._as_of(self._batches.last_published())

    def changes(self, after: int, version: int) -> Snapshot:
        """Return the changes from batch ``after`` (exclusive) to ``version`` (inclusive)."""
        parts = self._batches.written(after, version)
        return Snapshot(self, version, frozenset(parts), parts.get)

    def rows(self) -> DataFrame:
        """Return the latest row for each key as of this call, with its ``period``."""
        return self.snapshot().rows()

    def is_empty(self) -> bool:
        """Return whether the table has no committed batches."""
        return not self._batches.complete_last()

    def upsert(self, df: DataFrame) -> Snapshot:
        """Insert or overwrite entire rows unconditionally."""
        return self._write(self._clustered(df))

    def update(
        self,
        compute_updates: Callable[[Snapshot], DataFrame],
        reads: RowSelector | None = None,
        row_by_row: bool = False,
    ) -> Snapshot:
        """Upsert rows computed from a snapshot, retrying on conflicting concurrent writes.

        ``reads`` selects the concurrently written rows that ``compute_updates`` would have read.
        By default, these are the rows with the keys being written. Set ``row_by_row`` only if each
        output row depends solely on the latest row with the same key; a retry then recomputes only
        the concurrently written rows.
        """
        key, snapshot = self.spec.key, self.snapshot()

        def resolve_conflicts(
            staged_df: DataFrame, changes: Snapshot
        ) -> DataFrame | None:
            changes_df = changes.written_rows()
            conflicts_df = (
                reads(changes_df)
                if reads
                else changes_df.join(staged_df, key, "left_semi")
            )
            if conflicts_df.isEmpty():
                return None
            if row_by_row:
                stale_keys_df = checkpoint(
                    staged_df.select(key).join(conflicts_df, key, "left_semi")
                )
                return self._without(staged_df, stale_keys_df).unionByName(
                    self._clustered(compute_updates(changes))
                )
            return self._clustered(compute_updates(self._as_of(changes.version)))

        return self._write(
            self._clustered(compute_updates(snapshot)),
            snapshot.version,
            resolve_conflicts,
        )

    def upsert_unseen(self, df: DataFrame, order_by: str | None = None) -> Snapshot:
        """Upsert rows whose key is new or whose ``order_by``, if given, is the key's highest yet.

        ``df`` may contain duplicates, and the write is idempotent, as streaming requires. ``df`` is
        evaluated more than once, so checkpoint it first if it is expensive to compute.
        """
        snapshot = self.snapshot()
        incoming = IncomingBatch(df.select(self.spec.columns), self.spec, order_by)
        unseen_df = snapshot.unseen(incoming)

        def resolve_conflicts(
            staged_df: DataFrame, changes: Snapshot
        ) -> DataFrame | None:
            stale_keys_df = checkpoint(
                _find_already_applied_keys(
                    staged_df, changes.written_rows(), self.spec.key, order_by
                )
            )
            return (
                None
                if stale_keys_df.isEmpty()
                else self._without(staged_df, stale_keys_df)
            )

        if order_by:
            return self._write(
                self._clustered_latest(unseen_df, incoming),
                snapshot.version,
                resolve_conflicts,
            )
        return self._write(
            self._clustered(unseen_df.distinct()), snapshot.version, resolve_conflicts
        )

    def compact(self, min_batches: int = 1) -> set[date]:
        """Compact each period with at least ``min_batches`` folders and return those periods.

        Each period is committed independently, in place of its last batch. Concurrent writes take
        precedence over the compacted data, so they neither wait for a compaction nor undo one.
        """
        snapshot = self.snapshot()
        uncompacted = {
            p: ids for p, ids in snapshot.parts.items() if not is_compacted(ids[-1])
        }
        eligible = sorted(
            period for period, ids in uncompacted.items() if len(ids) >= min_batches
        )
        if eligible:
            session = clone_session(self.spark, SEPARATE_TASKS_CONF)
            snapshot = replace(
                snapshot, table=KeyedTable(session, self.path, self.spec)
            )
        for periods in batched(eligible, _MAX_CONCURRENT_COMPACTIONS):
            run_concurrently(
                self.spark,
                *(partial(self._compact, snapshot, period) for period in periods),
            )
        return set(eligible)

    def superseded_folders(self) -> list[str]:
        """List folders replaced by compaction, for a retention job to drop after readers finish."""
        return [f"{self.path}/{folder}" for folder in self._batches.superseded()]

    def _as_of(self, version: int) -> Snapshot:
        list_batches = cache(partial(self._batches.current, version=version))
        return Snapshot(self, version, self._batches.periods(), list_batches)

    def _compact(self, snapshot: Snapshot, period: date) -> None:
        versions_df = snapshot.in_periods({period}).written_rows()
        num_tasks = estimate_sort_tasks(versions_df)
        if num_tasks <= _MOST_KEY_RANGES:
            range_dfs = split_into_key_ranges(versions_df, self.spec.key, num_tasks)
        else:
            range_dfs = [versions_df.repartitionByRange(num_tasks, *self._order)]
        compacted_df = reduce(DataFrame.union, map(self._merged, range_dfs))
        with self._folder.draft() as staging_dir:
            compacted_df.write.parquet(f"{self.path}/{staging_dir}")
            self._batches.publish_compacted(
                staging_dir, period, through=snapshot.batches_of(period)[-1]
            )

    def _merged(self, versions_df: DataFrame) -> DataFrame:
        """Return the latest rows in key order. A key's versions must already share a partition."""
        spec = self.spec
        latest_first = Window.partitionBy(*spec.key, "period").orderBy(desc("batch"))
        columns = {"_rank": row_number().over(latest_first)}
        if spec.high_water:
            full_window = latest_first.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            columns[spec.high_water] = F.max(spec.high_water).over(full_window)
        latest_df = versions_df.withColumns(columns).filter("_rank = 1")
        return latest_df.sortWithinPartitions(spec.key).selectExpr(*spec.columns)

    def _write(
        self,
        df: DataFrame,
        version: int = 0,
        resolve_conflicts: RevisionFn | None = None,
    ) -> Snapshot:
        """Commit the clustered ``df``, valid as of batch ``version``, as the next batch.

        If other writers have committed since, ``resolve_conflicts`` receives the staged rows and
        the concurrent changes. It returns the clustered rows to write instead, or ``None`` if the
        staged rows are still valid.
        """
        schema = f"{to_ddl(self.spec.types)}, period date"

        def has_conflict(staging_path: str, latest_version: int) -> bool:
            nonlocal df, version
            if not resolve_conflicts or latest_version == version:
                return False
            staged_df = self.spark.read.schema(schema).parquet(staging_path)
            df, version = (
                resolve_conflicts(staged_df, self.changes(version, latest_version)),
                latest_version,
            )
            return df is not None

        with ExitStack() as staging_stack:
            for _ in range(_MAX_WRITE_ATTEMPTS):
                # A retry reads the previous staging folder, so keep it until the retry is written.
                with staging_stack.pop_all():
                    staging_dir = staging_stack.enter_context(self._folder.draft())
                    staging_path = f"{self.path}/{staging_dir}"
                    sorted_df = df.sortWithinPartitions(self._order)
                    sorted_df.write.parquet(staging_path, partitionBy="period")
                if not self._batches.periods(staging_dir):
                    return self.changes(0, 0)
                if new_version := self._batches.publish(
                    staging_dir, unless=partial(has_conflict, staging_path)
                ):
                    return self.changes(new_version - 1, new_version)
        raise WriteConflict(
            f"gave up updating {self.path} after {_MAX_WRITE_ATTEMPTS} attempts"
        )

    def _without(self, staged_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Remove the given keys from staged rows. A broadcast anti-join avoids reclustering."""
        if fits_broadcast(keys_df):
            return staged_df.join(broadcast(keys_df), self.spec.key, "left_anti")
        return self._clustered(staged_df.join(keys_df, self.spec.key, "left_anti"))

    def _clustered(self, df: DataFrame, num_tasks: int = 1) -> DataFrame:
        """Repartition so each task gets a narrow key range, regardless of period or series skew.

        Spark chooses the partition count unless ``num_tasks`` exceeds the default parallelism.
        """
        spec = self.spec
        typed_df = df.selectExpr(
            *(f"CAST({n} AS {t}) AS {n}" for n, t in spec.types.items())
        )
        df = typed_df.withColumn("period", spec.period())
        if is_small(df):
            return df.hint("rebalance", "period")
        if num_tasks > self.spark.sparkContext.defaultParallelism:
            return df.repartitionByRange(num_tasks, *self._order)
        return df.repartitionByRange(*self._order)

    def _clustered_latest(self, df: DataFrame, incoming: IncomingBatch) -> DataFrame:
        """Keep the row with the highest ``order_by`` per key, reusing the clustering shuffle.

        ``df`` is all or a subset of ``incoming``. Only hot keys that would skew a task are
        deduplicated beforehand.
        """
        order_by = incoming.order_by
        use_stats = df is incoming.rows and not is_small(df)
        num_tasks = estimate_sort_tasks(
            df, incoming.figures.row_bytes if use_stats else None
        )
        if hot_keys := incoming.crowded:
            is_hot_key = hot_keys.is_heavy()
            deduped_df = latest_per_key(df.filter(is_hot_key), self.spec.key, order_by)
            df = df.filter(~is_hot_key).unionByName(deduped_df)
        rank = row_number().over(
            Window.partitionBy(self._order).orderBy(desc(order_by))
        )
        ranked_df = self._clustered(df, num_tasks).withColumn("_rank", rank)
        return ranked_df.filter("_rank = 1").drop("_rank")

    def _create_if_absent(self) -> None:
        spec = self.spec
        layout = {
            "columns": spec.types,
            "key": spec.key,
            "folders": [spec.period_unit, "batch"],
        }
        layout_json = json.dumps(layout, indent=2)
        self._folder.create(
            _LAYOUT_FOLDER,
            lambda path: self._folder.write_text(f"{path}/{_LAYOUT_FILE}", layout_json),
        )
        if (
            json.loads(self._folder.read_text(f"{_LAYOUT_FOLDER}/{_LAYOUT_FILE}"))
            != layout
        ):
            raise ValueError(
                f"{self.path} holds a table with other columns, keys or folders"
            )


def _find_already_applied_keys(
    df: DataFrame, stored_df: DataFrame, key: list[str], order_by: str | None
) -> DataFrame:
    """Return the keys already stored with an ``order_by`` at or above their maximum in ``df``."""
    order_expr = order_by or "0"
    max_order_df = df.groupBy(key).agg(expr(f"max({order_expr}) AS _highest"))
    stored_df = stored_df.selectExpr(
        *(f"{n} AS _held_{n}" for n in key), f"{order_expr} AS _held"
    )
    join_condition = " AND ".join(
        [*(f"{n} = _held_{n}" for n in key), "_highest <= _held"]
    )
    return max_order_df.join(stored_df, expr(join_condition), "left_semi").select(key)
