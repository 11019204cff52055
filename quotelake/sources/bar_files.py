"""Read and parse downloaded CSV files of historical bars, with strict format validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnull,
    monotonically_increasing_id,
    size,
    split,
    when,
)

from quotelake.functions.text import parse_number, parse_time
from quotelake.operators.joins import skew_aware_join
from quotelake.schema import BARS, TableSpec
from quotelake.sizes import repartition_if_needed
from quotelake.workspace import checkpoint

BAD_LINES = TableSpec(
    key_types={"file_name": "string", "line_id": "bigint"},
    value_types={"reason": "string", "raw_line": "string"},
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all files at ``path``. ``line_id`` increases in line order per file."""
    lines_df = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("counter"),
        col("value").alias("raw_line"),
    )
    # A file block has fewer lines than bytes, so its offset plus the line index preserves order.
    lines_df = checkpoint(lines_df)
    block_key = ["file_name", "block_start"]
    first_counters_df = lines_df.groupBy(block_key).agg(
        F.min("counter").alias("first_counter")
    )
    line_id_expr = "2 * block_start + counter - first_counter AS line_id"
    return skew_aware_join(lines_df, first_counters_df, block_key).selectExpr(
        line_id_expr, "file_name", "raw_line"
    )


def parse_lines(lines_df: DataFrame, zone: str) -> DataFrame:
    """Parse each ``raw_line`` into bar columns and a rejection ``reason`` (null for valid lines).

    Headers and empty lines are skipped. Quoting is not supported and fields are not trimmed; a
    measure may be empty, ``NaN`` or a decimal number. Timestamps without an offset are interpreted
    in ``zone``. ``raw_line`` is retained only for invalid lines.
    """
    raw_fields = {name: get("fields", index) for index, name in enumerate(BARS.columns)}
    parsed_df = (
        repartition_if_needed(lines_df)
        .filter("raw_line != '' AND NOT startswith(raw_line, 'symbol,')")
        .withColumn("fields", split("raw_line", ","))
        .withColumns(
            {
                **{name: raw_fields[name] for name in BARS.series},
                "datetime": parse_time(raw_fields["datetime"], zone, fraction=False),
                **{name: parse_number(raw_fields[name]) for name in BARS.measures},
            }
        )
    )
    reason = coalesce(
        when(size("fields") != len(raw_fields), f"not {len(raw_fields)} fields"),
        *(when(col(name) == "", f"{name} is empty") for name in BARS.series),
        when(isnull("datetime"), "datetime is not a valid time"),
        *(
            when(isnull(name) & (raw_fields[name] != ""), f"{name} is not a number")
            for name in BARS.measures
        ),
    )
    return parsed_df.withColumn("reason", reason).selectExpr(
        *BAD_LINES.key,
        *BARS.columns,
        "reason",
        "nvl2(reason, raw_line, NULL) AS raw_line",
    )
