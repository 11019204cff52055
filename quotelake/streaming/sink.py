"""Start a streaming query with a ``foreachBatch`` sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, resuming from ``checkpoint_dir``.

    With a ``trigger_interval`` such as ``"1 minute"``, the query runs until stopped. Without one,
    it processes the data available at startup and then terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
