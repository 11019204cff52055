"""Lossless CSV serialization of bars and ticks.

Timestamps are written in the given time zone, with microsecond precision and a UTC offset.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.functions.text import format_time
from quotelake.functions.times import from_instant
from quotelake.schema import RecordType, to_ddl
from quotelake.sizes import repartition_if_needed

# Use RFC 4180 quoting. By default Spark trims strings and escapes quotes with a backslash.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable across tasks, so cap the number of records per file.
_LINES_PER_FILE = 1_000_000


def write_csv(df: DataFrame, record_type: RecordType, path: str, zone: str) -> None:
    """Write bars or ticks to a new directory as CSV files with headers."""
    formatted_timestamps = {name: format_time(name, zone) for name in record_type.times}
    export_df = repartition_if_needed(df.select(record_type.columns)).withColumns(
        formatted_timestamps
    )
    export_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_LINES_PER_FILE).csv(path)


def read_csv(spark: SparkSession, record_type: RecordType, path: str) -> DataFrame:
    """Read files written by ``write_csv``. ``time_text`` holds the raw ``datetime`` string."""
    reader = spark.read.schema(
        to_ddl(record_type.types | dict.fromkeys(record_type.times, "string"))
    )
    # Unquoted empty fields are always null. A unique null sentinel keeps "" as an empty string.
    reader = reader.options(**_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex)
    parsed_timestamps = {
        name: from_instant(col(name).cast("timestamp")) for name in record_type.times
    }
    return (
        reader.csv(path, mode="FAILFAST")
        .withColumns({"time_text": col("datetime"), **parsed_timestamps})
        .select(*record_type.key, "time_text", *record_type.values)
    )
