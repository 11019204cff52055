"""Core operations on bars and ticks: conform, deduplicate, upsert, filter and format."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number

from quotelake.functions.times import (
    from_instant,
    from_wall_clock,
    time_literal,
    to_wall_clock,
)
from quotelake.functions.values import is_live, all_not_null
from quotelake.schema import RecordType, TableSpec

# Gateway name reported for loaded rows. The original gateway is not stored.
STORE_GATEWAY = "DB"

# Column aliases used by trading software. Both are reserved words in SQL.
_COLUMN_ALIASES = {"interval": "bar_interval", "localtime": "local_time"}

_OPTIONAL_COLUMNS = {"local_time"}
_KEY_HASH = "_key_hash"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def live(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows."""
    return df.filter(is_live())


def mark_live(df: DataFrame) -> DataFrame:
    """Clear the ``deleted`` flag. Every save does this, which restores soft-deleted keys."""
    return df.withColumn("deleted", lit(False))


def mark_deleted(df: DataFrame) -> DataFrame:
    """Soft-delete rows by setting the ``deleted`` flag, preserving their values."""
    return df.withColumn("deleted", lit(True))


def drop_null_keys(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop rows with a null in any key column."""
    return feed.filter(all_not_null(spec.key))


def filter_by_kind(requests: DataFrame, record_type: RecordType) -> DataFrame:
    """Return the load or delete requests for the given record type."""
    return requests.filter(col("kind") == record_type.kind)


def filter_by_interval(bars: DataFrame, interval: str) -> DataFrame:
    """Return the bars whose interval label exactly matches ``interval``."""
    return bars.filter(col("bar_interval") == interval)


def matches_series(record_type: RecordType, tags: Mapping[str, str]) -> Column:
    """Build a predicate for one series. All tags are required and match as exact strings."""
    if set(tags) != set(record_type.series):
        raise ValueError(
            f"a {record_type.kind} series is named by {record_type.series}, not {list(tags)}"
        )
    return reduce(
        and_, (col(name) == lit(tag).cast("string") for name, tag in tags.items())
    )


def is_between(start: datetime, end: datetime) -> Column:
    """Build a predicate for the inclusive range ``start`` to ``end``, both given as naive UTC."""
    return col("datetime").between(time_literal(start), time_literal(end))


def collect_periods(df: DataFrame, spec: TableSpec) -> set[date]:
    """Collect the distinct partition periods. The result size is bounded by the date range."""
    return {period for (period,) in df.select(spec.period()).distinct().collect()}


def conform_to_schema(
    df: DataFrame,
    record_type: RecordType,
    *,
    zone: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cast the input to the ``record_type`` schema, dropping extra columns not listed in ``keep``.

    Timezone-aware timestamps keep their instant. Naive timestamps are read as UTC, or as wall-clock
    time in ``zone`` if given. All columns except ``local_time`` are required; ``interval`` and
    ``localtime`` are accepted as aliases.
    """
    for alias, name in _COLUMN_ALIASES.items():
        if alias in df.columns and name not in df.columns:
            df = df.withColumnRenamed(alias, name)
    input_types = dict(df.dtypes)
    if missing := [
        name
        for name in record_type.columns
        if name not in {*input_types, *_OPTIONAL_COLUMNS}
    ]:
        raise ValueError(f"{record_type.kind} rows lack the columns {missing}")
    if string_columns := [
        name for name in record_type.times if input_types.get(name) == "string"
    ]:
        raise ValueError(
            f"{string_columns} must be timestamps; a cast from text would drop its offset"
        )

    def cast_column(name: str, sql_type: str) -> Column:
        if name not in input_types:
            return lit(None).cast(sql_type)
        if name in record_type.times and input_types[name] == "timestamp":
            return from_instant(name)
        value = expr(f"CAST({name} AS {sql_type})")
        return (
            from_wall_clock(value, zone)
            if zone and name in record_type.times
            else value
        )

    columns = (
        cast_column(name, sql_type).alias(name)
        for name, sql_type in record_type.types.items()
    )
    return df.select(
        *columns, *(name for name in keep if name not in record_type.types)
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order_by`` order.

    Spark applies the one-row limit within each input partition before the shuffle, so at most
    one row per key and partition is shuffled, regardless of the number of duplicates.
    """
    return _deduplicate_with_key_hash(df, key, *order_by).drop(_KEY_HASH)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: str = "seq"
) -> DataFrame:
    """Keep the row with the highest ``order_by`` for each key."""
    return first_per_key(df, key, desc(order_by))


def join_on_key(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join two tables that have one row per key, and therefore no skew."""
    joined = _with_key_hash(left, key).join(
        _with_key_hash(right, key), [_KEY_HASH, *key], how
    )
    return joined.drop(_KEY_HASH)


def join_latest_with_stored(
    feed: DataFrame, stored: DataFrame, key: Sequence[str], order_by: str = "seq"
) -> DataFrame:
    """Left join the latest feed row for each key to the stored row with the same key.

    The join reuses the shuffle and sort from the deduplication.
    """
    latest_rows = _deduplicate_with_key_hash(feed, key, desc(order_by))
    return latest_rows.join(
        _with_key_hash(stored, key), [_KEY_HASH, *key], "left"
    ).drop(_KEY_HASH)


def upsert(stored: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert or replace entire rows by key. Both inputs must have one row per key."""
    return join_on_key(stored, changes, key, "left_anti").unionByName(changes)


def with_db_times(df: DataFrame, record_type: RecordType, zone: str) -> DataFrame:
    """Add ``db_<name>``, the wall-clock time in ``zone``, for each timestamp column."""
    return df.withColumns(
        {f"db_{name}": to_wall_clock(name, zone) for name in record_type.times}
    )


def get_load_columns(record_type: RecordType) -> list[Column | str]:
    """Return the load columns other than ``datetime``, to select after ``with_db_times``."""
    other_time_columns = [
        f"db_{name}" for name in record_type.times if name != record_type.time
    ]
    gateway = lit(STORE_GATEWAY).alias("gateway_name")
    return [
        *record_type.series,
        "db_datetime",
        *record_type.values,
        *other_time_columns,
        gateway,
    ]


def to_load_format(df: DataFrame, record_type: RecordType, zone: str) -> DataFrame:
    """Project stored rows to the load schema: UTC and wall-clock times, no internal columns."""
    return with_db_times(df, record_type, zone).select(
        "datetime", *get_load_columns(record_type)
    )


def _deduplicate_with_key_hash(
    df: DataFrame, key: Sequence[str], *order_by: Column | str
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(_KEY_HASH, *key).orderBy(*order_by))
    return (
        _with_key_hash(df, key)
        .withColumn("_rank", rank)
        .filter("_rank = 1")
        .drop("_rank")
    )


def _with_key_hash(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a key hash, which sorts faster as the leading column than the low-cardinality symbol."""
    return df.selectExpr("*", f"xxhash64({', '.join(key)}) AS {_KEY_HASH}")
