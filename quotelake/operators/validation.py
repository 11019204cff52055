"""Pre-write validation for null keys, conflicting duplicates and unknown codes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from quotelake.functions.values import hash_columns, all_not_null
from quotelake.operators.joins import skew_aware_join
from quotelake.operators.records import union_all
from quotelake.schema import RecordType, TableSpec

CODED_FIELDS = ("exchange", "bar_interval")

# Maps each null-count column in the report to the key column it checks.
_NULL_COUNT_COLUMNS = {
    "null_symbol": "symbol",
    "null_exchange": "exchange",
    "null_interval": "bar_interval",
    "null_datetime": "datetime",
}

REJECTED_CALLS = TableSpec(
    key_types={"batch_id": "bigint"},
    value_types=dict.fromkeys([*_NULL_COUNT_COLUMNS, "first_bad_seq"], "bigint"),
)


def validate_calls(feed: DataFrame, record_type: RecordType) -> DataFrame:
    """Report the row count, null key counts and acceptance status of each save call."""
    null_flags = [
        f"{f'isnull({key_column})' if key_column in record_type.key else 'false'} AS {count_column}"
        for count_column, key_column in _NULL_COUNT_COLUMNS.items()
    ]
    has_null_key = expr(" OR ".join(_NULL_COUNT_COLUMNS))
    return (
        feed.selectExpr("batch_id", "seq", *null_flags)
        .distinct()
        .groupBy(lit(record_type.kind).alias("kind"), "batch_id")
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(count_column).alias(count_column)
                for count_column in _NULL_COUNT_COLUMNS
            ),
            bool_and(~has_null_key).alias("accepted"),
            F.min(when(has_null_key, col("seq"))).alias("first_bad_seq"),
        )
    )


def find_rejected_calls(feed: DataFrame, record_type: RecordType) -> DataFrame:
    """Find save calls with a null in any key column. Valid rows are filtered out at the scan."""
    return validate_calls(
        feed.filter(~all_not_null(record_type.key)), record_type
    ).select(REJECTED_CALLS.columns)


def filter_accepted_rows(feed: DataFrame, record_type: RecordType) -> DataFrame:
    """Drop all rows of save calls with a null in any key column, since calls are atomic."""
    has_valid_key = all_not_null(record_type.key)
    rejected_calls = feed.filter(~has_valid_key).select("batch_id").distinct()
    return skew_aware_join(
        feed.filter(has_valid_key), rejected_calls, ["batch_id"], "left_anti"
    )


def require_keys(df: DataFrame, record_type: RecordType) -> None:
    """Raise ``ValueError`` if any row has a null key column."""
    if (
        invalid_row := df.filter(~all_not_null(record_type.key))
        .select(record_type.key)
        .first()
    ):
        raise ValueError(
            f"a {record_type.kind} has a null key column: {invalid_row.asDict()}"
        )


def require_no_conflicting_ties(
    df: DataFrame, record_type: RecordType, order_by: str | None
) -> None:
    """Raise ``ValueError`` if differing rows with the same key tie for the highest ``order_by``.

    DataFrames are unordered, so choosing between such rows would be nondeterministic.
    """
    value_hash = hash_columns(record_type.values)
    conflict_flags = (
        df.groupBy(*record_type.key, struct(order_by or lit(0)).alias("rank"))
        .agg((F.min(value_hash) != F.max(value_hash)).alias("differ"))
        .groupBy(*record_type.key)
        .agg(max_by("differ", "rank").alias("differ"))
    )
    if (
        conflicting_key := conflict_flags.filter("differ")
        .select(record_type.key)
        .first()
    ):
        raise ValueError(
            f"different rows share the key {conflicting_key.asDict()}; order_by must rank them"
        )


def build_known_codes(
    exchange_codes: DataFrame, interval_codes: DataFrame
) -> DataFrame:
    """Build the ``(field, code)`` lookup table of known codes used by the checks below."""
    return union_all(
        codes.select(lit(field).alias("field"), col(field).alias("code"))
        for field, codes in zip(
            CODED_FIELDS, (exchange_codes, interval_codes), strict=True
        )
    )


def require_known_codes(df: DataFrame, known_codes: DataFrame) -> None:
    """Raise ``ValueError`` if any row uses an exchange or interval missing from ``known_codes``."""
    used_codes = _unpivot_codes(df).select("field", "code").distinct()
    if unknown_code := used_codes.join(
        known_codes, ["field", "code"], "left_anti"
    ).first():
        raise ValueError(f"unknown {unknown_code.field} code {unknown_code.code!r}")


def count_unknown_codes(
    sources: Mapping[str, DataFrame], known_codes: DataFrame
) -> DataFrame:
    """Count the rows and distinct symbols that use each unknown code, per source.

    Rows with a ``seq`` come from a feed and are deduplicated, so redeliveries count only once.
    """
    used_codes = union_all(
        _unpivot_codes(df).withColumn("source", lit(name))
        for name, df in sources.items()
    )
    if "seq" not in used_codes.columns:
        used_codes = used_codes.withColumn("seq", lit(None).cast("bigint"))
    unknown_codes = skew_aware_join(
        used_codes, known_codes, ["field", "code"], "left_anti"
    )
    return (
        unknown_codes.groupBy("source", "field", "code", "symbol", "seq")
        .agg(when(isnull("seq"), count("*")).otherwise(1).alias("rows"))
        .groupBy("source", "field", "code")
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("symbol").alias("symbol_count"),
        )
    )


def _unpivot_codes(df: DataFrame) -> DataFrame:
    code_columns = [field for field in CODED_FIELDS if field in df.columns]
    id_columns = [name for name in ("symbol", "seq") if name in df.columns]
    return df.unpivot(id_columns, code_columns, "field", "code").filter(
        "code IS NOT NULL"
    )
