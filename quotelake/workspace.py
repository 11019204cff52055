"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quotelake.sizes import is_small
from quotelake.sources.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="quotelake-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def passing_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a temporary Parquet table in the shared folder and delete it on exit.

    A checkpoint is only cleaned up by a later garbage collection, which is too late for very large data.
    """
    spark = rows.sparkSession
    shared_folder = Folder(spark, get_shared_folder(spark))
    with shared_folder.draft() as temp_name:
        rows.write.parquet(f"{shared_folder.path}/{temp_name}/rows")
        yield spark.read.schema(rows.schema).parquet(
            f"{shared_folder.path}/{temp_name}/rows"
        )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` for reuse if large. Small DataFrames are cheaper to recompute."""
    return rows if is_small(rows) else checkpoint(rows)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        # Each thread needs its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
