"""Streaming jobs that apply upserts, and optionally deletes, to a store's bar and tick tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.values import all_not_null
from quotelake.operators import journal, records
from quotelake.operators.joins import skew_aware_join
from quotelake.schema import TableSpec
from quotelake.sources.keyed_table import KeyedTable
from quotelake.store import MarketTable, live_rows
from quotelake.streaming import sink
from quotelake.workspace import materialize_if_large, run_concurrently


def get_quarantine_table(target: MarketTable) -> KeyedTable:
    """Return the quarantine table for streamed rows with a null key column."""
    spec = TableSpec(key_types={"seq": "bigint"}, value_types=target.record.types)
    return target.store.table(f"keyless_{target.record.kind}s", spec)


def record_feed(
    target: MarketTable,
    feed_df: DataFrame,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of bars or ticks continuously. Late rows and corrections always apply.

    All feeds into a table, batch or streaming, must share one ``seq`` sequence. Rows with a null
    key are written to ``get_quarantine_table(target)``.
    """
    quarantine = get_quarantine_table(target)

    def process_batch(batch_df: DataFrame) -> None:
        _save_micro_batch(records.mark_live(batch_df), target, quarantine)

    return sink.start(
        records.conform_to_schema(feed_df, target.record, keep=["seq"]),
        process_batch,
        checkpoint_dir,
        trigger_interval,
    )


def follow_journal(
    target: MarketTable,
    feed_df: DataFrame,
    deletes_df: DataFrame,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Keep a replica in sync from streams of saves and deletes, which may arrive out of order.

    The latest delete for each series is persisted, so a late save that precedes it is written as
    soft-deleted, and a late delete does not affect rows saved after its ``after_seq``.
    """
    record = target.record
    quarantine = get_quarantine_table(target)
    deletes_table = target.store.table(
        f"last_{record.kind}_deletes",
        TableSpec(
            key_types=dict.fromkeys(record.series, "string"),
            value_types={"after_seq": "bigint"},
        ),
    )
    events_df = records.union_all(
        [
            records.conform_to_schema(feed_df, record, keep=["seq"]),
            deletes_df.select(*record.series, "after_seq"),
        ]
    )

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = materialize_if_large(batch_df)
        is_delete = isnotnull("after_seq")
        new_deletes_df = materialize_if_large(
            journal.get_latest_deletes(batch_df.filter(is_delete), record)
        )

        def select_rows_to_delete(df: DataFrame) -> DataFrame:
            return skew_aware_join(df, new_deletes_df, record.series).filter(
                journal.is_saved_before_delete()
            )

        def soft_delete_stored_rows() -> None:
            target.table.update(
                lambda snapshot: records.mark_deleted(
                    live_rows(snapshot, select_rows_to_delete)
                ),
                reads=lambda df: skew_aware_join(
                    df, new_deletes_df, record.series, "left_semi"
                ),
            )

        if not new_deletes_df.isEmpty():
            run_concurrently(
                target.store.spark,
                lambda: deletes_table.upsert_unseen(new_deletes_df, "after_seq"),
                soft_delete_stored_rows,
            )
        saves_df = records.mark_live(batch_df.filter(~is_delete).drop("after_seq"))
        _save_micro_batch(
            journal.apply_deletes(
                saves_df, deletes_table.rows().drop("period"), record
            ),
            target,
            quarantine,
        )

    return sink.start(events_df, process_batch, checkpoint_dir, trigger_interval)


def _save_micro_batch(
    df: DataFrame, target: MarketTable, quarantine: KeyedTable
) -> None:
    has_valid_key = all_not_null(target.record.key)
    run_concurrently(
        target.store.spark,
        lambda: target.apply_feed(df.filter(has_valid_key)),
        lambda: quarantine.upsert(
            records.latest_per_key(df.filter(~has_valid_key), ["seq"])
        ),
    )
