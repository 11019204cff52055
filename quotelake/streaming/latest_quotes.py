"""Maintain the latest quote for each instrument in Spark's streaming state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from quotelake.operators.quotes import BEST_QUOTE
from quotelake.operators.records import drop_null_keys
from quotelake.schema import INSTRUMENT_COLUMNS, INSTRUMENT_TYPES, TICKS, TableSpec
from quotelake.sources.keyed_table import KeyedTable
from quotelake.streaming import sink

# Quote structs compare field by field, so datetime and then seq determine the latest.
LATEST_QUOTES = TableSpec(
    key_types=INSTRUMENT_TYPES,
    value_types={
        "datetime": "timestamp_ntz",
        "seq": "bigint",
        **dict.fromkeys(
            ["last_price", "volume", "open_interest", *BEST_QUOTE], "double"
        ),
        "local_time": "timestamp_ntz",
    },
)


class LatestQuotes:
    """A table in ``folder`` with one row per instrument. A late tick never replaces a newer one.

    The ``max`` aggregate is unaffected by duplicates and arrival order, so the state is one row per
    instrument and needs no deduplication.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._checkpoint = f"{folder}/checkpoint"
        self._table = KeyedTable(spark, f"{folder}/quotes", LATEST_QUOTES)

    def follow(
        self, feed_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Update the table from a tick stream; see ``sink.start`` for ``trigger_interval``."""
        latest_df = (
            drop_null_keys(feed_df, TICKS)
            .groupBy(INSTRUMENT_COLUMNS)
            .agg(F.max(struct(*LATEST_QUOTES.values)).alias("quote"))
            .select(*INSTRUMENT_COLUMNS, "quote.*")
        )
        return sink.start(
            latest_df,
            self._table.upsert,
            self._checkpoint,
            trigger_interval,
            output_mode="update",
        )

    def rows(self) -> DataFrame:
        """Return the quotes as of the last completed micro-batch."""
        return self._table.rows().drop("period")
