"""Find training texts that overlap benchmark items, allowing for token substitutions.

A spaced seed hashes the tokens at a mask's 1 positions and ignores those at its 0 positions.
Item seeds are joined with text seeds, and the tokens around each hit are compared. The masks are
lossless: for any placement of substitutions in an overlap, at least one mask avoids them all.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from quotelake.llm.arrays import slice_by_budget, concat_ranges, mix64
from quotelake.llm.frames import (
    left_join_lookup,
    checkpoint_and_cleanup,
    with_struct_fields,
)
from quotelake.llm.tally import document_key
from quotelake.llm.words import Words, build_list_array, make_text_udf, to_valid_utf8

_HITS_PER_BATCH = 50_000


@dataclass(frozen=True)
class OverlapCriteria:
    """Overlap thresholds and the spaced-seed masks used to find candidates.

    An overlap is ``window`` consecutive aligned tokens with at most ``substitutions`` mismatches.
    Items too short for that must match in full; those below ``min_tokens`` are ignored as generic.
    """

    window: int = 13
    substitutions: int = 2
    min_tokens: int = 8
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")

    def __post_init__(self):
        match_patterns = map(
            set, combinations(range(self.window), self.window - self.substitutions)
        )
        if not all(
            map(self._is_seeded, [set(range(self.min_tokens)), *match_patterns])
        ):
            raise ValueError("these masks would miss some overlaps")
        if any(
            len(mask) > self.window or mask != mask.strip("0") for mask in self.masks
        ):
            raise ValueError("a mask must begin and end with 1 and fit into the window")

    def _is_seeded(self, match_positions: set[int]) -> bool:
        return any(
            all(
                start + offset in match_positions
                for offset, bit in enumerate(mask)
                if bit == "1"
            )
            for mask in self.masks
            for start in match_positions
        )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    criteria: OverlapCriteria = OverlapCriteria(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``contaminated``, the ``item_ids`` that a text overlaps, and its ``matched_tokens``.

    ``items`` has two columns: an integer ID and a text. Tokens are lowercased alphanumeric runs,
    indexed from 0, so matching ignores case, punctuation and line breaks. Items are partitioned by
    measured size, with about ``index_bytes`` of text per index. Each index is broadcast and
    requires one corpus scan; a single index needs no shuffle.

    Null and empty texts are never flagged, nor is any text if ``items`` is empty. Items with a null
    ID or text are dropped and the rest deduplicated. Texts are not truncated, and identical texts
    get identical results.
    """

    def find_overlaps(partition: DataFrame) -> Column:
        index = _SeedIndex.build(partition.toArrow(), criteria)
        result_schema = "item_ids array<long>, matched_tokens array<long>"
        return make_text_udf(index.overlaps, result_schema)(to_valid_utf8(text))

    partitions = _partition_items(items, index_bytes)
    result_cols = ("item_ids", "matched_tokens")
    if len(partitions) == 1:
        result_df = with_struct_fields(docs, find_overlaps(partitions[0]))
    else:
        join_keys = document_key(doc_id, text)
        key_cols = [key.alias(name) for name, key in join_keys.items()]
        scans = (
            docs.select(*key_cols, inline(array(find_overlaps(p)))) for p in partitions
        )
        matches_df = reduce(
            DataFrame.union,
            (checkpoint_and_cleanup(df.filter(size("item_ids") > 0)) for df in scans),
        )
        agg_exprs = [
            array_distinct(flatten(collect_set(c))).alias(c) for c in result_cols
        ]
        result_df = left_join_lookup(
            docs,
            checkpoint_and_cleanup(matches_df.groupBy(*join_keys).agg(*agg_exprs)),
            **join_keys,
        )
        result_df = result_df.withColumns(
            {c: sort_array(coalesce(c, array())) for c in result_cols}
        )
    return result_df.withColumn("contaminated", size("item_ids") > 0)


def _partition_items(items: DataFrame, index_bytes: int) -> list[DataFrame]:
    """Hash-partition items so no partition exceeds ``index_bytes`` plus the largest item's size."""
    items = items.toDF("id", "text")
    items = items.select(col("id").cast("long"), to_valid_utf8("text").alias("text"))
    items = items.dropna().distinct()
    item_bytes = octet_length("text") + 64
    total_bytes, max_item_bytes = items.agg(
        F.sum(item_bytes), F.max(item_bytes)
    ).first()
    num_partitions = math.ceil((total_bytes or 1) / index_bytes)
    while num_partitions > 1:
        partition_id = pmod(xxhash64("id", "text"), lit(num_partitions))
        partition_sizes = dict(
            items.groupBy(partition_id).agg(F.sum(item_bytes)).collect()
        )
        if max(partition_sizes.values()) <= index_bytes + max_item_bytes:
            return [items.filter(partition_id == i) for i in sorted(partition_sizes)]
        num_partitions += num_partitions // 4 + 1
    return [items]


@dataclass(frozen=True)
class _SeedIndex:
    """Index of benchmark items, storing their zero-separated tokens and sorted seed hashes."""

    overlap: OverlapCriteria
    tokens: np.ndarray
    item_ids: np.ndarray
    item_starts: np.ndarray
    required: np.ndarray  # minimum number of matching tokens for an overlap, per item
    seeds: np.ndarray
    seed_positions: np.ndarray
    occupied: np.ndarray  # membership prefilter, indexed by the low bits of a seed hash

    @classmethod
    def build(cls, items: pa.Table, criteria: OverlapCriteria) -> "_SeedIndex":
        words = Words.normalised(items["text"].combine_chunks())
        tokens, starts = words.spaced(gap=criteria.window)
        counts = np.where(words.counts() >= criteria.min_tokens, words.counts(), 0)
        positions = [
            concat_ranges(starts, np.maximum(counts - len(m) + 1, 0))
            for m in criteria.masks
        ]
        seeds = np.concatenate(
            [
                _hash_spaced_seeds(tokens, m)[pos]
                for m, pos in zip(criteria.masks, positions)
            ]
        )
        order = np.argsort(seeds)
        occupied = np.zeros(8 << max(len(seeds).bit_length(), 17), bool)
        occupied[seeds & len(occupied) - 1] = True
        min_matches = np.minimum(counts, criteria.window - criteria.substitutions)
        seed_pos = np.concatenate(positions)[order].astype(np.int32)
        ids = items["id"].to_numpy()
        return cls(
            criteria, tokens, ids, starts, min_matches, seeds[order], seed_pos, occupied
        )

    def overlaps(self, texts: pa.Array) -> pa.Array:
        tokens, starts = Words.normalised(texts).spaced(gap=self.overlap.window)
        is_matched = np.zeros(len(tokens), bool)
        row_item_pairs = set()
        for text_pos, item_pos in self._hits(tokens):
            item_idx = np.searchsorted(self.item_starts, item_pos, "right") - 1
            hit_idx, match_pos = self._verify(
                tokens, text_pos, item_pos, self.required[item_idx]
            )
            is_matched[match_pos] = True
            hit_idx = np.unique(hit_idx)
            row_idx = np.searchsorted(starts, text_pos[hit_idx], "right") - 1
            row_item_pairs.update(
                zip(row_idx.tolist(), self.item_ids[item_idx[hit_idx]].tolist())
            )
        rows, ids = np.array(sorted(row_item_pairs), np.int64).reshape(-1, 2).T
        positions = np.flatnonzero(is_matched)
        token_rows = np.searchsorted(starts, positions, "right") - 1
        columns = [
            build_list_array(len(texts), rows, pa.array(ids)),
            build_list_array(
                len(texts), token_rows, pa.array(positions - starts[token_rows])
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["item_ids", "matched_tokens"])

    def _hits(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and item positions of matching seeds in batches of bounded size."""
        for mask in self.overlap.masks:
            seeds = _hash_spaced_seeds(tokens, mask)
            candidates = np.flatnonzero(self.occupied[seeds & len(self.occupied) - 1])
            starts = np.searchsorted(self.seeds, seeds[candidates])
            counts = np.searchsorted(self.seeds, seeds[candidates], "right") - starts
            for batch in slice_by_budget(counts, _HITS_PER_BATCH):
                item_pos = self.seed_positions[
                    concat_ranges(starts[batch], counts[batch])
                ]
                yield np.repeat(candidates[batch], counts[batch]), item_pos

    def _verify(
        self,
        tokens: np.ndarray,
        text_pos: np.ndarray,
        item_pos: np.ndarray,
        min_matches: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hit index and text position of each matching token in a verified overlap."""
        window = self.overlap.window
        context_offsets = np.arange(1 - window, window)
        item_tokens = self.tokens[item_pos[:, None] + context_offsets]
        is_match = (tokens[text_pos[:, None] + context_offsets] == item_tokens) & (
            item_tokens != 0
        )
        is_overlap = (
            sliding_window_view(is_match, window, axis=1).sum(axis=2)
            >= min_matches[:, None]
        )
        is_covered = np.zeros_like(is_match)
        for offset in range(window):
            is_covered[:, offset : offset + window] |= is_overlap
        hit_idx, offset_idx = np.nonzero(is_match & is_covered)
        return hit_idx, text_pos[hit_idx] + context_offsets[offset_idx]


def _hash_spaced_seeds(tokens: np.ndarray, mask: str) -> np.ndarray:
    """Hash the tokens selected by the mask's 1 bits at each position where the mask fits."""
    num_seeds = len(tokens) - len(mask) + 1
    factors = mix64(np.arange(len(mask), dtype=np.uint64)) | np.uint64(1)
    hashes = np.zeros(num_seeds, np.uint64)
    for offset, bit in enumerate(mask):
        if bit == "1":
            hashes += tokens[offset : offset + num_seeds] * factors[offset]
    return hashes.view(np.int64)
