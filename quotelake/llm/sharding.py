"""Assign rows to shards using Maglev consistent hashing (Eisenbud et al., 2016).

Slot counts differ by at most one between shards, and few slots are reassigned when a shard is added
or removed. Each row needs one hash and one lookup, using only built-in functions and no shuffle.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

from quotelake.llm.frames import make_temp_column_name

TABLE_SIZE = 65_537
# The table is broadcast at 16 bytes per slot. Its size is a parameter, independent of data volume.
_MAX_TABLE_SIZE = 1 << 21


def build_lookup_table(
    shards: int | Iterable[int], size: int = TABLE_SIZE
) -> list[int]:
    """Return the shard id for each slot.

    ``shards`` is the shard count, or the active shard ids if some have been removed. In round-robin
    order, each shard claims the first free slot in its preference list. Because ``size`` is prime,
    any step size visits every slot. Keep ``size`` fixed when adding or removing shards.
    """
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 1 <= len(shard_ids) <= size <= _MAX_TABLE_SIZE:
        raise ValueError(f"need 1 <= shards <= table size <= {_MAX_TABLE_SIZE}")
    if size < 2 or any(
        size % divisor == 0 for divisor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError("the table size must be prime")
    table: list[int | None] = [None] * size
    round_robin = cycle(
        [(shard, _iter_preferred_slots(shard, size)) for shard in shard_ids]
    )
    for shard, preferred_slots in islice(round_robin, size):
        table[next(slot for slot in preferred_slots if table[slot] is None)] = shard
    return table


def assign_shards(
    df: DataFrame,
    shards: int | Iterable[int],
    key: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add a ``shard`` column derived only from the ``key`` columns.

    Assignment is deterministic across runs. Duplicate rows share a shard, as do rows with a null
    key. No other columns are read, and empty input produces empty output.
    """
    slot_col = make_temp_column_name("slot")
    shard_col = make_temp_column_name("shard")
    shard_by_slot = split(
        lit(",".join(map(str, build_lookup_table(shards, table_size)))), ","
    )
    lookup_df = df.sparkSession.range(1, numPartitions=1)
    lookup_df = lookup_df.select(
        posexplode(shard_by_slot.cast("array<int>")).alias(slot_col, shard_col)
    )
    row_slot = pmod(xxhash64(*key), lit(table_size))
    joined_df = df.join(broadcast(lookup_df), row_slot == col(slot_col))
    return joined_df.withColumn("shard", col(shard_col)).drop(slot_col, shard_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned into ``shard=N`` directories. ``path`` must not already exist.

    The rebalance hint splits large shards across multiple tasks and files.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _iter_preferred_slots(shard: int, size: int) -> Iterator[int]:
    digest = hashlib.blake2b(str(shard).encode(), digest_size=16).digest()
    offset = int.from_bytes(digest[:8]) % size
    step = int.from_bytes(digest[8:]) % (size - 1) + 1
    return ((offset + i * step) % size for i in range(size))
