"""Collect statistics and detect key skew in an incoming batch before it is written."""

from datetime import date
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import collect_set, expr

from quotelake.operators.skew import SkewSlices
from quotelake.schema import TableSpec
from quotelake.sizes import is_small, total_bytes


class BatchStats(NamedTuple):
    """A batch's partitions, minimum ``order_by`` value, and total key and row sizes in bytes."""

    periods: set[date]
    lowest: Any
    key_bytes: int
    row_bytes: int


class IncomingBatch:
    """A batch to be written, with its statistics (``figures``) and skewed keys (``crowded``).

    Spark does not apply column pruning to a micro-batch's source scan, so each separate query would
    read it in full. For large batches, statistics are therefore collected in the same pass that
    samples for skew. Batches that are small or have no ``order_by`` skip sampling and compute their
    statistics lazily.
    """

    def __init__(self, df: DataFrame, spec: TableSpec, order_by: str | None):
        self.rows = df
        self.order_by = order_by
        self.crowded: SkewSlices | None = None
        self._observed: dict[str, Any] = {}
        self._aggregates = [
            # Cast to strings: observed dates would use Java's legacy calendar, which skips some days.
            collect_set(spec.period()).cast("array<string>").alias("periods"),
            expr(f"min({order_by or 0})").alias("lowest"),
            total_bytes(df.select(spec.key)).alias("key_bytes"),
            total_bytes(df).alias("row_bytes"),
        ]
        if order_by and not is_small(df):
            observation = Observation()
            self.crowded = SkewSlices(
                df.observe(observation, *self._aggregates), spec.key
            )
            self._observed = observation.get

    @cached_property
    def figures(self) -> BatchStats:
        """Statistics for the entire batch, not just the sampled rows."""
        metrics = self._observed or self.rows.agg(*self._aggregates).first().asDict()
        return BatchStats(
            **metrics | {"periods": set(map(date.fromisoformat, metrics["periods"]))}
        )
