"""Full-table read views: live rows only, with ordering and database time zone conversion."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.times import DEFAULT_ZONE, MINUTE, micros_between
from quotelake.operators import records
from quotelake.operators.ordered import with_global_row_number
from quotelake.plans.outputs import for_bars_and_ticks
from quotelake.schema import BARS, TICKS
from quotelake.sources.dataset import Dataset


def project_bars(
    spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Project all live bars to the load output schema."""
    return records.to_load_format(Dataset(spark, folder).live(BARS), BARS, zone)


def project_ticks(
    spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Project all live ticks to the load output schema."""
    return records.to_load_format(Dataset(spark, folder).live(TICKS), TICKS, zone)


def filter_live(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys of all live bars and ticks."""
    data = Dataset(spark, folder)
    return for_bars_and_ticks(
        spark,
        lambda record: data.live(record).select(*record.labelled_series(), "datetime"),
    )


def sort_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last price of every live tick with a global row number, oldest first."""
    ticks = Dataset(spark, folder).live(TICKS).select(*TICKS.key, "last_price")
    return with_global_row_number(ticks, ["datetime", *TICKS.series])


def time_to_db_zone(
    spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Convert the start time of each live bar to the database time zone."""
    return project_bars(spark, folder, zone).select(*BARS.key, "db_datetime")


def optional_localtime_out(
    spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return each live tick's receipt time in UTC and in ``zone``, or null if none was recorded."""
    return project_ticks(spark, folder, zone).select(
        *TICKS.key, "local_time", "db_local_time"
    )


def ticks_in_database_zone(
    spark: SparkSession, folder: str, zone: str = "America/New_York"
) -> DataFrame:
    """Return live ticks in ``zone``, with the UTC offset to disambiguate the repeated DST hour."""
    offset = (micros_between("datetime", "db_datetime") / MINUTE).cast("int")
    return project_ticks(spark, folder, zone).select(
        *TICKS.key,
        "db_datetime",
        offset.alias("utc_offset_minutes"),
        "db_local_time",
        "last_price"
    )
