"""Acceptance test for a store's file system under concurrent saves, deletes and loads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, max_by, pmod, xxhash64

from quotelake.functions.values import hash_columns
from quotelake.operators import history, overview, ranges, records, validation
from quotelake.plans.outputs import open_store, restored_table
from quotelake.schema import INSTRUMENT_COLUMNS, TICKS
from quotelake.sources.dataset import Dataset
from quotelake.store import MarketTable
from quotelake.workspace import checkpoint, materialize_if_large, run_concurrently


def concurrent_store_access(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    recorders: int = 3,
    turns: int = 2,
) -> DataFrame:
    """Save, delete and load ticks from concurrent clients, then check consistency per series.

    Feed calls are hash-partitioned into ``turns`` saves per recorder, so that all recorders write
    to the same series and often to the same keys. Load requests are served twice while other
    clients are writing: after the deletes, and after the first recorder's first save. On a
    consistent store the last three columns are 0:

    - ``lost_saves``: saved keys whose stored values do not match their latest tick;
    - ``undeleted_rows``: rows of a deleted series that are live without having been re-saved;
    - ``torn_loads``: load results with some, but not all, of the new keys unique to one save.
    """
    data = Dataset(spark, folder)
    ticks = restored_table(data, TICKS, output)
    feed = data.feed(TICKS).withColumn(
        "save", pmod(xxhash64("batch_id"), recorders * turns)
    )
    deletes = data.deletes(TICKS)
    requests = data.loads(TICKS)
    expected_rows = checkpoint(
        validation.filter_accepted_rows(feed, TICKS)
        .groupBy(TICKS.key)
        .agg(
            max_by(hash_columns(TICKS.values), "seq").alias("sent_values"),
            expr("if(min(save) = max(save), min(save), NULL) AS save"),
        )
    )
    requested_ranges = history.get_valid_ranges(requests, TICKS, ticks.store.zone)
    single_save_keys = ranges.prefilter_by_ranges(
        expected_rows.filter("save IS NOT NULL"), requested_ranges, INSTRUMENT_COLUMNS
    )
    new_keys = materialize_if_large(
        single_save_keys.drop("sent_values").join(
            data.stored(TICKS), TICKS.key, "left_anti"
        )
    )

    def create_client() -> MarketTable:
        return open_store(spark, ticks.store.root).ticks

    def run_loads() -> DataFrame:
        loaded_rows = create_client().serve(requests, labels=new_keys)
        return checkpoint(_rows_per_save(loaded_rows.filter("save IS NOT NULL")))

    def run_recorder(recorder_id: int) -> DataFrame | None:
        client, observed_counts = create_client(), None
        for save_id in range(recorder_id * turns, (recorder_id + 1) * turns):
            client.save_calls(feed.filter(col("save") == save_id))
            observed_counts = run_loads() if save_id == 0 else observed_counts
        return observed_counts

    def run_deletes() -> DataFrame:
        create_client().delete_all(deletes)
        return run_loads()

    counts_after_delete, counts_after_save, *_ = run_concurrently(
        spark, run_deletes, *(partial(run_recorder, n) for n in range(recorders))
    )
    expected_counts = _rows_per_save(
        ranges.rows_in_ranges(new_keys, requested_ranges, INSTRUMENT_COLUMNS)
    )
    actual_rows = ticks.rows(held_values=hash_columns(TICKS.values))
    checks = [
        records.join_on_key(actual_rows, expected_rows, TICKS.key, "full").selectExpr(
            *INSTRUMENT_COLUMNS,
            "int(held_values IS NOT NULL) AS stored_rows",
            "int(sent_values IS NOT NULL) AS saved_keys",
            "int(sent_values IS NOT NULL AND NOT sent_values <=> held_values) AS lost_saves",
            "int(sent_values IS NULL AND NOT deleted) AS undeleted_rows",
        ),
        counts_after_delete.union(counts_after_save)
        .subtract(expected_counts)
        .selectExpr(*INSTRUMENT_COLUMNS, "1 AS torn_loads"),
        deletes.selectExpr(*INSTRUMENT_COLUMNS, "1 AS deletes"),
    ]
    count_columns = [
        "stored_rows",
        "saved_keys",
        "lost_saves",
        "undeleted_rows",
        "torn_loads",
    ]
    return (
        records.union_all(checks)
        .groupBy(INSTRUMENT_COLUMNS)
        .agg(*overview.sum_aggs(*count_columns, "deletes"))
        .filter("stored_rows + saved_keys > 0")
        .withColumn("undeleted_rows", expr("if(deletes > 0, undeleted_rows, 0)"))
        .drop("deletes")
    )


def _rows_per_save(answers: DataFrame) -> DataFrame:
    return answers.groupBy("request_id", *INSTRUMENT_COLUMNS, "save").count()
