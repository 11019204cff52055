"""Data size estimation and the thresholds used to choose an execution strategy.

These session settings tune execution and never affect results:

``spark.quotelake.smallInputBytes``
    A step whose input tables are all below this size runs as a plain join or window.
``spark.quotelake.sliceRows``
    The approximate minimum number of rows per slice when splitting a skewed group.
``spark.quotelake.broadcastBytes``
    The maximum measured size of a table that can be broadcast.
``spark.quotelake.sortBytes``
    The approximate bytes each task sorts in memory when saving a feed or compacting a partition.
"""

import sys

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark.errors import UnsupportedOperationException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import AtomicType, StringType

from quotelake.sources.folder import Folder

SMALL_INPUT_SETTING = "spark.quotelake.smallInputBytes"
SLICE_ROWS_SETTING = "spark.quotelake.sliceRows"
BROADCAST_BYTES_SETTING = "spark.quotelake.broadcastBytes"
SORT_BYTES_SETTING = "spark.quotelake.sortBytes"

DEFAULTS = {
    SMALL_INPUT_SETTING: 8 << 20,
    SLICE_ROWS_SETTING: 20_000,
    BROADCAST_BYTES_SETTING: 64 << 20,
    SORT_BYTES_SETTING: 128 << 20,
}

_MIN_BYTES_PER_TASK = 256 << 10
_ROW_GROUP_BYTES = 128 << 20


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks a stage over ``df`` needs to fully use the cluster."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if is_small(df):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def slice_rows(spark: SparkSession) -> int:
    """Return the configured rows per slice, sized to fit comfortably in one task."""
    return _get_int_setting(spark, SLICE_ROWS_SETTING)


def is_small(*dfs: DataFrame) -> bool:
    """Return whether every table scanned by ``dfs`` is small enough for a single task.

    Sampling or measuring such input would cost more than any skew in it. The check uses file
    sizes, so it does not trigger a Spark job. An unknown size is treated as large.
    """
    threshold = _get_int_setting(dfs[0].sparkSession, SMALL_INPUT_SETTING)
    return all(
        size_bytes < threshold for df in dfs for size_bytes in _estimate_input_bytes(df)
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition evenly before expensive per-row work if the scan would leave cores idle.

    A scan cannot split a Parquet row group, so a medium-sized file is often read by a single task.
    """
    size_bytes = sum(_estimate_input_bytes(df))
    num_tasks = estimate_task_count(df)
    if not 2 * _MIN_BYTES_PER_TASK <= size_bytes < num_tasks * _ROW_GROUP_BYTES:
        return df
    return df.repartition(min(num_tasks, size_bytes // _MIN_BYTES_PER_TASK))


def fits_broadcast(df: DataFrame, size_bytes: int | None = None) -> bool:
    """Check the in-memory size against the broadcast threshold, running a job if it is unknown."""
    if size_bytes is None:
        [(size_bytes,)] = df.agg(total_bytes(df)).collect()
    return size_bytes <= get_broadcast_threshold(df.sparkSession)


def estimate_sort_tasks(df: DataFrame, size_bytes: int | None = None) -> int:
    """Estimate the number of tasks needed to sort ``df`` in memory.

    Runs a job to measure large input if ``size_bytes`` is not given.
    """
    if is_small(df):
        return 1
    if size_bytes is None:
        [(size_bytes,)] = df.agg(total_bytes(df)).collect()
    return size_bytes // _get_int_setting(df.sparkSession, SORT_BYTES_SETTING) + 1


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that can be broadcast."""
    return _get_int_setting(spark, BROADCAST_BYTES_SETTING)


def total_bytes(df: DataFrame) -> Column:
    """Build an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    size_exprs = [f"{16 + 8 * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(octet_length({field.name}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"coalesce(octet_length(to_json({field.name})), 0)")
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def _get_int_setting(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, str(DEFAULTS[key])))


def _estimate_input_bytes(df: DataFrame) -> list[int]:
    """Return the scan sizes shown by ``explain("cost")``, which PySpark does not expose.

    If a Spark version does not provide them, all input is treated as large: slower but correct.
    """
    try:
        scans = df._jdf.queryExecution().analyzed().collectLeaves()
        return [
            _estimate_scan_bytes(df.sparkSession, scans.apply(i))
            for i in range(scans.size())
        ]
    except (UnsupportedOperationException, Py4JError, AttributeError):
        return [sys.maxsize]


def _estimate_scan_bytes(spark: SparkSession, scan: JavaObject) -> int:
    """Estimate the size of a scan in bytes.

    Spark can greatly underestimate checkpoints, so use file sizes for those reported as small.
    """
    size_bytes = scan.stats().sizeInBytes()
    is_checkpoint = scan.nodeName() == "LogicalRDD" and scan.rdd().isCheckpointed()
    if is_checkpoint and size_bytes < _get_int_setting(spark, SMALL_INPUT_SETTING):
        checkpoint_path = scan.rdd().getCheckpointFile()
        return (
            Folder(spark, checkpoint_path.get()).size()
            if checkpoint_path.isDefined()
            else sys.maxsize
        )
    return size_bytes
