"""Count fingerprints across a corpus and report the repeated ones back to each block of texts.

There is one fingerprint per word, so shuffling a row for each would move many times more data than
the corpus itself. Instead, each block pre-aggregates its fingerprints and sends the totals in
compressed packets to buckets, which are range-partitioned by fingerprint. Buckets respond only for
fingerprints that occur more than once. The texts are never shuffled, and even a hot key reaches its
bucket at most once per block.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from quotelake.llm.arrays import lengths_to_offsets, find_run_starts, mix64
from quotelake.llm.frames import freeing_shuffles, get_shuffle_partitions
from quotelake.llm.words import BLOCK_BYTES, iter_block_slices
from quotelake.workspace import passing_table

_PACKET_SCHEMA = "address long, lane long, entries long, data binary"
_PACKET_COLUMNS = ["address", "lane", "entries", "data"]
# Reserved lanes for packets that a block sends to itself.
_LOCAL_REPEATS, _DOCUMENTS = -1, -2
_BLOCKS_PER_PARTITION = 1 << 24
_BYTES_PER_WORD = 6


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning settings for fingerprint counting. Neither value affects the results.

    A task holds the fingerprints for ``block_bytes`` of text at a time. Above a few terabytes, the
    block size grows with the square root of the corpus size (24 MB at 100 TB), so a fingerprint
    present in every block at most doubles its bucket's size. A task writes at most ``fan_out``
    packets per block; larger bucket counts use a multi-stage shuffle to avoid tiny packets.
    """

    block_bytes: int = BLOCK_BYTES
    fan_out: int = 2048


class Entries(NamedTuple):
    """Fingerprint occurrences, stored as parallel arrays of 64-bit integers."""

    key: np.ndarray
    check: (
        np.ndarray
    )  # second half of the fingerprint, used when 64 bits are not enough
    owner: (
        np.ndarray
    )  # rank of the occurrence; in a response, the fingerprint's minimum rank
    times: np.ndarray  # in a response, the fingerprint's total occurrence count
    block: np.ndarray
    slot: np.ndarray  # position within the block

    @classmethod
    def of(
        cls, block: int, key: np.ndarray, slot: np.ndarray, owner=0, check=0
    ) -> "Entries":
        columns = (key, check, owner, 1, block, slot)
        return cls(
            *(np.broadcast_to(column, len(key)).astype(np.int64) for column in columns)
        )

    def take(self, indices: np.ndarray) -> "Entries":
        return Entries(*(column[indices] for column in self))


class Block(NamedTuple):
    """A batch of documents, keyed by ``doc_id`` and ``variant``, and their fingerprint entries."""

    number: int
    documents: pa.RecordBatch
    entries: Entries


def document_key(doc_id: str, text: str) -> dict[str, Column]:
    """Return a composite key that distinguishes documents even when ids are null or reused."""
    return {
        "doc_id": col(doc_id).cast("long"),
        "variant": xxhash64(col(text).cast("string")),
    }


class RepeatedFingerprints(AbstractContextManager):
    """The occurrences of all fingerprints that appear at least twice.

    Results are stored in the shared directory until the next count replaces them or the ``with``
    block exits.
    """

    def __init__(
        self,
        docs: DataFrame,
        doc_id: str,
        text: str,
        fingerprint_fn: Callable[[int, pa.RecordBatch, pa.Array], Block],
        layout: PartitionLayout,
    ):
        """Count the fingerprints from each ``fingerprint_fn(block_id, documents, texts)`` call."""
        key_cols = [key.alias(name) for name, key in document_key(doc_id, text).items()]
        texts_df = docs.select(*key_cols, col(text).cast("string").alias("text"))
        corpus_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
        block_bytes = max(
            layout.block_bytes, math.isqrt(_BYTES_PER_WORD * corpus_bytes)
        )
        n_buckets = max(
            get_shuffle_partitions(docs.sparkSession), corpus_bytes // block_bytes
        )
        router = _ShuffleRouter(n_buckets, layout.fan_out)

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_id = TaskContext.get().partitionId() * _BLOCKS_PER_PARTITION
            for batch in batches:
                for block_slice in iter_block_slices(batch["text"], block_bytes):
                    rows = batch[block_slice]
                    yield from router.questions(
                        fingerprint_fn(
                            block_id, rows.drop_columns("text"), rows["text"]
                        )
                    ).to_batches()
                    block_id += 1

        # Sort so that a retried task produces the same blocks.
        requests_df = texts_df.sortWithinPartitions("doc_id", "variant").mapInArrow(
            build_requests, _PACKET_SCHEMA
        )
        self._routes, self._tables = router, ExitStack()
        self._count(requests_df)

    def __exit__(self, *exc_info) -> None:
        self._tables.close()

    def is_empty(self) -> bool:
        return self._parcels.filter(col("lane") >= 0).isEmpty()

    def map(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block. Materialise the result before recounting or exiting."""
        by_block = self._parcels.groupBy("address")
        return by_block.applyInArrow(
            lambda packets: func(_unpack_result_block(packets)), schema
        )

    def recount(self, derive_entries: Callable[[Block], Entries]) -> None:
        """Count the new fingerprints that ``derive_entries`` builds from each block's repeats."""
        router = self._routes

        def build_requests(block: Block) -> pa.Table:
            return router.questions(block._replace(entries=derive_entries(block)))

        self._count(self.map(build_requests, _PACKET_SCHEMA))

    def _count(self, requests_df: DataFrame) -> None:
        responses = passing_table(_shuffle_round_trip(requests_df, self._routes))
        with self._tables.pop_all(), freeing_shuffles(requests_df.sparkSession):
            self._parcels = self._tables.enter_context(responses)


@dataclass(frozen=True)
class _ShuffleRouter:
    """Routes packets from blocks to buckets and back.

    A packet is addressed to a span of adjacent destinations. Its lane acts as a salt: with as many
    lanes as destinations in the span, each group is no larger than a single destination's data.
    """

    buckets: int
    fan_out: int

    def questions(self, block: Block) -> pa.Table:
        entries, run_starts = _with_fingerprint_totals(block.entries)
        local_repeats = entries.take(np.delete(np.arange(len(entries.key)), run_starts))
        local_repeats.times[:] = 0
        docs_buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(docs_buffer, block.documents.schema) as writer:
            writer.write(block.documents)
        sender = int(self._home(np.array([block.number]))[0])
        return pa.concat_tables(
            [
                self.to_buckets(entries.take(run_starts), sender, self.spans()[0]),
                _pack_entries(local_repeats, local_repeats.block, _LOCAL_REPEATS),
                _parcels(
                    [block.number],
                    _DOCUMENTS,
                    [0],
                    [docs_buffer.getvalue().to_pybytes()],
                ),
            ]
        )

    def spans(self) -> list[int]:
        spans = [1]
        while spans[0] * self.fan_out < self.buckets:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def answer(self, entries: Entries, sender: int, span: int) -> pa.Table:
        entries, _ = _with_fingerprint_totals(entries)
        return self.to_blocks(
            entries.take(np.flatnonzero(entries.times > 1)), sender, span
        )

    def to_buckets(self, entries: Entries, sender: int, span: int) -> pa.Table:
        bucket_ids = ((entries.key >> 32) + (1 << 31)) * self.buckets >> 32
        return _pack_entries(entries, bucket_ids // span, sender % span)

    def to_blocks(self, entries: Entries, sender: int, span: int) -> pa.Table:
        addresses = entries.block if span == 1 else self._home(entries.block) // span
        return _pack_entries(entries, addresses, sender % span)

    def _home(self, block_ids: np.ndarray) -> np.ndarray:
        return (mix64(block_ids.view(np.uint64)) % np.uint64(self.buckets)).view(
            np.int64
        )


def _shuffle_round_trip(packets_df: DataFrame, router: _ShuffleRouter) -> DataFrame:
    widest_span, *remaining_spans = router.spans()
    for span in remaining_spans:
        packets_df = _forward_packets(packets_df, router.to_buckets, span, "lane")
    packets_df = _forward_packets(packets_df, router.answer, widest_span, "address")
    for span in remaining_spans:
        packets_df = _forward_packets(packets_df, router.to_blocks, span, "lane")
    return packets_df


def _forward_packets(
    packets_df: DataFrame,
    route_fn: Callable[[Entries, int, int], pa.Table],
    span: int,
    sender_col: str,
) -> DataFrame:
    """Shuffle packets by address and lane, then forward each group's entries with ``route_fn``."""

    def forward(group: pa.Table) -> pa.Table:
        if group["lane"][0].as_py() < 0:
            return group
        return route_fn(_unpack_entries(group), group[sender_col][0].as_py(), span)

    return packets_df.groupBy("address", "lane").applyInArrow(forward, _PACKET_SCHEMA)


def _unpack_result_block(packets: pa.Table) -> Block:
    is_docs_packet = packets["lane"].to_numpy() == _DOCUMENTS
    docs_reader = pa.ipc.open_stream(packets.filter(is_docs_packet)["data"][0].as_py())
    entries, _ = _with_fingerprint_totals(
        _unpack_entries(packets.filter(~is_docs_packet))
    )
    return Block(packets["address"][0].as_py(), docs_reader.read_next_batch(), entries)


def _with_fingerprint_totals(entries: Entries) -> tuple[Entries, np.ndarray]:
    """Return sorted entries with per-fingerprint aggregates, and each fingerprint's start index."""
    entries = entries.take(np.argsort(entries.key))
    run_starts = find_run_starts(entries.key, entries.check)
    if len(run_starts) > len(find_run_starts(entries.key)):
        entries = entries.take(np.lexsort((entries.check, entries.key)))
        run_starts = find_run_starts(entries.key, entries.check)
    run_lengths = np.diff(run_starts, append=len(entries.key))
    entries.owner[:] = np.repeat(
        np.minimum.reduceat(entries.owner, run_starts), run_lengths
    )
    entries.times[:] = np.repeat(
        np.add.reduceat(entries.times, run_starts), run_lengths
    )
    # The sort order of equal keys is CPU-dependent, so break ties deterministically.
    tied_idx = np.flatnonzero(np.repeat(run_lengths > 1, run_lengths))
    run_ids = np.repeat(run_starts[run_lengths > 1], run_lengths[run_lengths > 1])
    sorted_idx = tied_idx[np.argsort(run_ids << 32 | entries.slot[tied_idx])]
    entries.block[tied_idx], entries.slot[tied_idx] = (
        entries.block[sorted_idx],
        entries.slot[sorted_idx],
    )
    return entries, run_starts


def _pack_entries(entries: Entries, addresses: np.ndarray, lane: int) -> pa.Table:
    """Compress entries into one packet per address, using delta-encoded keys and byte shuffling."""
    order = np.argsort(addresses, kind="stable")
    run_starts = find_run_starts(addresses[order])
    byte_planes = np.empty((len(entries), 8, len(order)), np.uint8)
    for name, column, plane in zip(Entries._fields, entries, byte_planes):
        values = column[order]
        if name == "key":
            first_keys = values[run_starts]
            values = np.diff(values, prepend=0)
            values[run_starts] = first_keys
        plane[:] = values.view(np.uint8).reshape(-1, 8).T
    codec = pa.Codec("zstd", 1)
    offsets = np.append(run_starts, len(order))
    payloads = [
        codec.compress(byte_planes[..., start:end].tobytes(), asbytes=True)
        for start, end in pairwise(offsets)
    ]
    return _parcels(addresses[order[run_starts]], lane, np.diff(offsets), payloads)


def _unpack_entries(packets: pa.Table) -> Entries:
    codec = pa.Codec("zstd")
    offsets = lengths_to_offsets(packets["entries"].to_numpy()).tolist()
    n_fields = len(Entries._fields)
    byte_planes = np.empty((n_fields, 8, offsets[-1]), np.uint8)
    for payload, (start, end) in zip(packets["data"], pairwise(offsets)):
        decompressed = codec.decompress(
            payload.as_buffer(), n_fields * 8 * (end - start)
        )
        byte_planes[..., start:end] = np.frombuffer(decompressed, np.uint8).reshape(
            n_fields, 8, -1
        )
    columns = np.zeros((n_fields, offsets[-1], 8), np.uint8)
    for column, byte in np.argwhere(byte_planes.max(axis=2, initial=0)):
        columns[column, :, byte] = byte_planes[column, byte]
    entries = Entries(*columns.view(np.int64)[..., 0])
    for start, end in pairwise(offsets):
        np.cumsum(entries.key[start:end], out=entries.key[start:end])
    return entries


def _parcels(addresses, lane: int, entry_counts, payloads: list[bytes]) -> pa.Table:
    header_columns = [
        pa.array(column, pa.int64())
        for column in (addresses, [lane] * len(payloads), entry_counts)
    ]
    return pa.table([*header_columns, pa.array(payloads, pa.binary())], _PACKET_COLUMNS)
