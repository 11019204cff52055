"""Load a bar table over successive runs (shifts) of batch and streaming ingestion, then replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from quotelake.functions.values import finite_or_null, zero_if_null
from quotelake.operators import overview, validation
from quotelake.operators.joins import skew_aware_join
from quotelake.operators.ordered import with_global_row_number
from quotelake.plans.outputs import open_store, restored_table
from quotelake.plans.writing.deletes import HISTORY_GATEWAYS
from quotelake.schema import BARS
from quotelake.sources.dataset import SCHEMAS, Dataset
from quotelake.sources.folder import Folder
from quotelake.streaming.recorder import record_feed


def operate_bar_store(
    spark: SparkSession, folder: str, output: str | None = None, shifts: int = 12
) -> DataFrame:
    """Ingest the bar feed in incremental runs (shifts) and summarize the series after each.

    Accepted save calls are split evenly into consecutive shifts. Each shift reopens the store,
    saves its historical downloads as a batch and streams its remaining rows; both paths keep the
    highest ``seq`` per key. One extra shift replays all streamed rows, which is idempotent. Each
    summary is written to ``overviews/shift=N``, and an interrupted job resumes after the last one.
    """
    dataset = Dataset(spark, folder)
    bar_table = restored_table(dataset, BARS, output)
    bar_table.report_rejected(dataset.feed(BARS))
    root = Folder(spark, bar_table.store.root)

    def stage_feed(path: str) -> None:
        assigned_df = _assign_shifts(
            validation.filter_accepted_rows(dataset.feed(BARS), BARS), shifts
        )
        ingest_mode = when(
            col("gateway_name").isin(*HISTORY_GATEWAYS), "batch"
        ).otherwise("stream")
        assigned_df.withColumn("way", ingest_mode).write.partitionBy(
            "way", "shift"
        ).parquet(path)

    staging = Folder(spark, root.create("inbox", stage_feed))

    def run_shift(shift: int) -> DataFrame:
        table = open_store(spark, root.path).bars
        batch_dir = f"way=batch/shift={shift}"
        stream_dir = f"way=stream/shift={shift}" if shift <= shifts else "way=stream"
        if staging.exists(batch_dir):
            reader = spark.read.schema(SCHEMAS["bar_feed"])
            table.save_calls(reader.parquet(f"{staging.path}/{batch_dir}"))
        if staging.exists(stream_dir):
            reader = spark.readStream.schema(SCHEMAS["bar_feed"])
            stream_df = reader.parquet(
                f"{staging.path}/{stream_dir}", recursiveFileLookup=True
            )
            record_feed(
                table, stream_df, f"{root.path}/progress/shift={shift}"
            ).awaitTermination()
        checksum = F.sum(zero_if_null(F.abs(finite_or_null("close_price")))).alias(
            "close_checksum"
        )
        by_series = table.live(read_once=True).groupBy(BARS.series)
        return by_series.agg(*overview.extent_aggs(), checksum)

    for shift in range(1, shifts + 2):
        if not root.exists(overview_dir := f"overviews/shift={shift}"):
            root.create(overview_dir, run_shift(shift).write.parquet)
    return spark.read.parquet(f"{root.path}/overviews").selectExpr(
        "shift", "* EXCEPT (shift)"
    )


def _assign_shifts(feed_df: DataFrame, shifts: int) -> DataFrame:
    calls_df = with_global_row_number(
        feed_df.select("batch_id").distinct(), ["batch_id"]
    )
    shift_expr = (
        f"1 + {shifts} * (position - 1) DIV {max(calls_df.count(), 1)} AS shift"
    )
    return skew_aware_join(
        feed_df, calls_df.selectExpr("batch_id", shift_expr), ["batch_id"]
    )
