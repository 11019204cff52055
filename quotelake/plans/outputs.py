"""Shared helpers for combining job results and managing job output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.times import DEFAULT_ZONE
from quotelake.operators.records import union_all
from quotelake.schema import RECORD_TYPES, RecordType
from quotelake.sources.dataset import Dataset
from quotelake.sources.folder import Folder
from quotelake.store import MarketStore, MarketTable
from quotelake.workspace import new_folder_path, run_concurrently


def for_bars_and_ticks(
    spark: SparkSession, job: Callable[[RecordType], DataFrame]
) -> DataFrame:
    """Run ``job`` concurrently for both record types and union the results."""
    return union_all(
        run_concurrently(spark, *(partial(job, record) for record in RECORD_TYPES))
    )


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new path under the shared folder."""
    return output or new_folder_path(spark, "output")


def open_store(
    spark: SparkSession, output: str | None, zone: str = DEFAULT_ZONE
) -> MarketStore:
    """Open the store at the path returned by ``resolve_output_folder``."""
    return MarketStore(spark, resolve_output_folder(spark, output), zone)


def restored_table(
    data: Dataset, record: RecordType, output: str | None, zone: str = DEFAULT_ZONE
) -> MarketTable:
    """Open the target table, restoring it from the dataset's stored rows if it is empty."""
    target = open_store(data.spark, output, zone).of(record)
    if target.table.is_empty():
        target.restore(data.stored(record))
    return target


def load_or_fit_model(
    spark: SparkSession, folder: str, name: str, fit: Callable[[], DataFrame]
) -> DataFrame:
    """Load model ``name`` from ``folder``, fitting and saving it first if it does not exist."""
    path = Folder(spark, folder).create(
        name, lambda staging_path: fit().write.parquet(staging_path)
    )
    return spark.read.parquet(path)


def write_version(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` to a new ``name/version=N`` folder and read it back."""
    spark = df.sparkSession
    return spark.read.parquet(Folder(spark, folder).add_version(name, df.write.parquet))
