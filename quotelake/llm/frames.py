"""DataFrame utilities shared by several operators."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from quotelake.sizes import fits_broadcast
from quotelake.workspace import checkpoint

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup for query plans created inside this context.

    Shuffle files are not read again once a result is written, but would otherwise fill executor
    disks until a later garbage collection. An explicit session setting is left unchanged.
    """
    was_unset = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
    if was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up its upstream shuffle files."""
    with freeing_shuffles(df.sparkSession):
        df = df.select("*")
    return checkpoint(df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def make_temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().int}"


def left_join_lookup(df: DataFrame, table: DataFrame, **join_keys: Column) -> DataFrame:
    """Left join the value columns of the lookup ``table`` onto ``df``.

    ``join_keys`` maps the table's key columns to expressions over ``df``; the join is null-safe.
    Pass a checkpointed table so that both sides are plain shuffles, which lets adaptive query
    execution (AQE) split skewed partitions.
    """
    temp_names = {name: make_temp_column_name(name) for name in table.columns}
    conditions = [
        key.eqNullSafe(col(temp_names[name])) for name, key in join_keys.items()
    ]
    joined = df.join(table.toDF(*temp_names.values()), conditions, "left")
    value_columns = {
        name: col(temp_names[name]) for name in temp_names if name not in join_keys
    }
    return joined.withColumns(value_columns).drop(*temp_names.values())


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint a typically small table and add a broadcast hint if its measured size allows."""
    table = checkpoint_and_cleanup(table)
    return broadcast(table) if fits_broadcast(table) else table


def hash_sample(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` rows, choosing the smallest hashes of the unique ``key``."""
    key_hash, row_count = xxhash64(key), df.count()
    if row_count <= sample_size:
        return df
    # Prefilter so the task that applies the exact limit sees few more rows than it keeps.
    prefilter = key_hash / 2.0**64 + 0.5 < (2 * sample_size + 100) / row_count
    return df.filter(prefilter).orderBy(key_hash, key).limit(sample_size)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    temp_col = make_temp_column_name("record")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
