"""Range joins between time ranges and series rows, with cost proportional to the output size.

Joining on the series and filtering on time compares every request with every row, and the largest
series also gets the most requests. Instead, range bounds are sorted together with the rows. This
maps each range to a span of row numbers, which is fetched by an equi-join on row number blocks.

A range has a unique ``request_id``, the series columns, and inclusive UTC ``start`` and ``end``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
)

from quotelake.operators.joins import skew_aware_join, prune_unmatched_rows
from quotelake.operators.ordered import (
    RunningAggregate,
    count_before,
    with_running_aggregates,
)
from quotelake.operators.records import join_on_key, union_all
from quotelake.operators.skew import SkewSlices
from quotelake.operators.thinning import prune_to_lookback_days
from quotelake.sizes import fits_broadcast, is_small, estimate_task_count
from quotelake.workspace import materialize_if_large

# Values of the ``side`` column. On timestamp ties, starts sort before data rows and ends after.
START, ROW, END = -1, 0, 1

# Time bucket widths in minutes: half an hour, a day and two months.
_BITMAP_STEP_MINUTES = (30, 24 * 60, 61 * 24 * 60)
_BLOCK_ROWS = 128
_BLOCKS_PER_SPAN = 64
_BLOCKS_PER_RUN = 4096
_LOWEST_ID = f"{-(1 << 63)}L"
_HIGHEST_ID = f"{(1 << 63) - 1}L"


def prefilter_by_ranges(
    df: DataFrame, ranges: DataFrame, series: list[str]
) -> DataFrame:
    """Drop most rows that fall outside every range of their series, before any shuffle.

    Besides its earliest start and latest end, each series gets a circular 64-bit bitmap per bucket
    width, marking the time buckets that its ranges overlap. This also prunes the gaps between
    distant ranges, at a per-row cost that is independent of the number of ranges.
    """
    bitmap_steps = {f"_dial_{step}": step for step in _BITMAP_STEP_MINUTES}
    coverage = ranges.groupBy(series).agg(
        expr("min(start) AS _start"),
        expr("max(end) AS _end"),
        *(
            expr(f"bit_or({_range_bitmap_sql(step)}) AS {name}")
            for name, step in bitmap_steps.items()
        ),
    )
    bit_checks = (
        f"getbit({name}, {_time_bucket_sql('datetime', step)} & 63) = 1"
        for name, step in bitmap_steps.items()
    )
    predicate = " AND ".join(["datetime BETWEEN _start AND _end", *bit_checks])
    return prune_unmatched_rows(
        df, coverage, series, expr(predicate), span=("_start", "_end")
    )


def _time_bucket_sql(time_col: str, step_minutes: int) -> str:
    return f"int(({time_col} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL {step_minutes} MINUTE)"


def _range_bitmap_sql(step_minutes: int) -> str:
    """Return SQL for a bitmap with one bit set per time bucket of a range, wrapping at 64 bits."""
    first = _time_bucket_sql("start", step_minutes)
    last = _time_bucket_sql("end", step_minutes)
    mask = f"shiftrightunsigned(-1L, greatest(63 - ({last} - {first}), 0))"
    return f"shiftleft({mask}, {first}) | shiftrightunsigned({mask}, -{first})"


def interleave_range_bounds(
    df: DataFrame, ranges: DataFrame, series: list[str], **columns: RunningAggregate
) -> DataFrame:
    """Interleave the rows with both bounds of each range and add running aggregates per series."""
    bounds_sql = (
        f"({START} AS side, start AS datetime), ({END} AS side, end AS datetime)"
    )
    bounds = ranges.selectExpr("* EXCEPT (start, end)", f"inline(array({bounds_sql}))")
    timeline = union_all([df.selectExpr("*", f"{ROW} AS side"), bounds])
    return with_running_aggregates(
        timeline, series, ["datetime", "side", "request_id"], **columns
    )


def rows_in_ranges(
    df: DataFrame, ranges: DataFrame, series: list[str], labels: DataFrame | None = None
) -> DataFrame:
    """Join each range to the rows it contains, with a 1-based ``position`` in time order.

    Extra columns of ``ranges`` are passed through, as are those of ``labels``, which has at most
    one row per key. Joining ``labels`` afterwards would shuffle each row once per matching range.
    """
    numbered, spans = _number(prefilter_by_ranges(df, ranges, series), ranges, series)
    if labels is not None:
        numbered = join_on_key(numbered, labels, [*series, "datetime"], "left")
    matched = _join_spans_to_rows(numbered, spans, series)
    return matched.withColumn("position", expr("_number - _first + 1"))


def get_lookback_rows(
    df: DataFrame, ranges: DataFrame, series: list[str], lookback: int
) -> DataFrame:
    """Return the last ``lookback`` rows before each ``start``; ``rows_back`` is 1 for the latest."""
    history_ranges = ranges.selectExpr(
        "request_id",
        *series,
        "TIMESTAMP_NTZ '0001-01-01' AS start",
        "start - INTERVAL 1 MICROSECOND AS end",
    )
    numbered, spans = _number(
        prune_to_lookback_days(df, ranges, series, lookback), history_ranges, series
    )
    lookback_spans = spans.withColumn(
        "_first", greatest("_first", col("_stop") - lookback)
    )
    return _join_spans_to_rows(numbered, lookback_spans, series).withColumn(
        "rows_back", expr("_stop - _number")
    )


def _number(
    df: DataFrame, ranges: DataFrame, series: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a per-series ``_number``, and the ranges as ``[_first, _stop)`` spans.

    The timeline is evaluated once per output. Keys are unique, so the numbering is deterministic,
    and the evaluation for the spans reads and shuffles only key columns.
    """
    is_row = expr(f"side = {ROW}")
    timeline = interleave_range_bounds(df, ranges, series, _number=count_before(is_row))
    spans = (
        timeline.filter(~is_row)
        .groupBy(ranges.drop("start", "end").columns)
        .agg(expr("min(_number) AS _first"), expr("max(_number) AS _stop"))
    )
    return timeline.filter(is_row).select(*df.columns, "_number"), spans


def _join_spans_to_rows(
    numbered: DataFrame, spans: DataFrame, series: list[str]
) -> DataFrame:
    """Join each span to the rows whose row numbers it covers.

    If the list of requested blocks is small enough, it is broadcast to avoid shuffling the rows.
    Otherwise the output can be far larger than both inputs, so the partition count is set explicitly
    rather than derived from the input size. Long spans are repartitioned in runs before being
    exploded into blocks, and heavily requested blocks are replicated across several tasks.
    """
    num_tasks = estimate_task_count(spans)
    join_keys = [*series, "_block"]
    numbered, spans = _with_block_size(
        numbered, materialize_if_large(spans.filter("_first < _stop")), series
    )
    first_block = expr("_first DIV _size")
    last_block = expr("(_stop - 1) DIV _size")
    runs = spans.withColumn(
        "_run", _explode_sequence(first_block, last_block, _BLOCKS_PER_RUN)
    )
    block_id = _explode_sequence(
        col("_run"), least(last_block, expr(f"_run + {_BLOCKS_PER_RUN - 1}"))
    )
    blocks = numbered.withColumn("_block", expr("_number DIV _size")).drop("_size")
    in_span = "_number >= _first AND _number < _stop"

    if not is_small(blocks) and fits_broadcast(
        requested := runs.withColumn("_block", block_id)
    ):
        return blocks.join(broadcast(requested), join_keys).filter(in_span)
    requested = runs.repartition(num_tasks, "request_id", "_run").withColumn(
        "_block", block_id
    )
    if skew_slices := SkewSlices(requested, join_keys, ["request_id"]):
        requested = skew_slices.assign(requested, "_copy")
        blocks = skew_slices.assign(blocks, "_first_copy", _LOWEST_ID)
        blocks = skew_slices.assign(blocks, "_last_copy", _HIGHEST_ID)
        blocks = blocks.withColumn(
            "_copy", _explode_sequence(col("_first_copy"), col("_last_copy"))
        )
        join_keys.append("_copy")
    joined = requested.repartition(num_tasks, *join_keys).join(
        blocks.repartition(num_tasks, *join_keys).hint("merge"), join_keys
    )
    return joined.filter(in_span)


def _with_block_size(
    numbered: DataFrame, spans: DataFrame, series: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Add the per-series block size to both DataFrames as ``_size``.

    For long spans, block size grows with mean span length. The requested block count thus scales
    with the span count rather than the output size, and few extra rows are compared at span edges.
    """
    block_size = lit(_BLOCK_ROWS)
    if not is_small(numbered):
        blocks_per_span = max(_BLOCKS_PER_SPAN, estimate_task_count(numbered))
        sizes = spans.groupBy(series).agg(
            expr(f"ceil(avg(_stop - _first) / {blocks_per_span}) _size")
        )
        size_overrides = sizes.filter(col("_size") > block_size)
        numbered, spans = (
            skew_aware_join(df, size_overrides, series, "left")
            for df in (numbered, spans)
        )
        block_size = coalesce("_size", block_size)
    return numbered.withColumn("_size", block_size), spans.withColumn(
        "_size", block_size
    )


def _explode_sequence(first: Column, last: Column, step: int = 1) -> Column:
    return explode(sequence(first, last, lit(step)))
