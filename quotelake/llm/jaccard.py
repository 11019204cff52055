"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Count shingles across the corpus. A shingle unique to one document contributes to no overlap,
   and a document with too many unique shingles cannot match any other.
2. Group documents with the same size and shared shingles into an equivalence class, so that exact
   duplicates, and templates that differ in a unique field, are searched only once.
3. Apply prefix filtering: matching documents must share one of their rarest shingles. Each class
   is assigned to one cell per distinct owner (first containing document) of its rarest shingles.
   Large cells are split into tiles of bounded size.
4. Within each tile, run a T-occurrence search on an inverted index to find classes with the
   required overlap. A tile emits a link count and one edge per class, never the matching pairs.
"""

import hashlib
import math
from collections import defaultdict
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from quotelake.llm.arrays import (
    hash_combine,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_starts,
)
from quotelake.llm.components import connected_components
from quotelake.llm.divide_skip import InvertedIndex
from quotelake.llm.frames import (
    left_join_lookup,
    checkpoint_and_cleanup,
    get_shuffle_partitions,
    make_temp_column_name,
)
from quotelake.llm.tally import (
    Block,
    Entries,
    PartitionLayout,
    RepeatedFingerprints,
    document_key,
)
from quotelake.llm.words import BLOCK_ROWS, Words, window_fingerprints

_PROFILE_SCHEMA = (
    "doc_id long, variant long, n_shingles long, row long, "
    "digest binary, shingles binary, cells array<long>"
)
# Minimum load counted per shingle set, which also bounds the number of sets in a tile.
_MIN_LOAD = 256


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    tile_shingles: int = 250_000,
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    A document is represented by its distinct n-grams of ``shingle_words`` words, ASCII-lowercased;
    a shorter text is a single shingle. Shingles are compared by 64-bit fingerprints. Two rows are
    linked if their Jaccard similarity is at least ``threshold``, using exact arithmetic.
    ``component_id`` is the smallest id in the connected component, and ``n_links`` is the number
    of directly linked rows. ``tile_shingles`` and ``layout`` bound per-task memory and do not
    affect the result.

    Null and blank texts match nothing. Each row is a separate document, so duplicate rows link to
    each other. Rows with a null id are included, and a component of only such rows has a null id.
    Texts are not truncated, other columns are ignored, and empty input gives an empty result.
    """
    clustered = _cluster_near_duplicates(
        docs, threshold, shingle_words, doc_id, text, tile_shingles, layout
    )
    return clustered.selectExpr(
        "doc_id", "n_shingles", "first.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    tile_shingles: int = 250_000,
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Deduplicate by keeping the row with the smallest id in each ``jaccard_join`` component.

    Null ids sort last, and a row hash breaks ties. Rows without words form their own components
    and are kept, though they are still deduplicated on id and text.
    """
    clustered = _cluster_near_duplicates(
        docs, threshold, shingle_words, doc_id, text, tile_shingles, layout
    )
    keep_col = make_temp_column_name("stays")
    row_number_col = make_temp_column_name("turn")
    representatives = clustered.select(
        "first.doc_id", "first.variant", lit(True).alias(keep_col)
    ).distinct()
    keys = {
        make_temp_column_name(name): key
        for name, key in document_key(doc_id, text).items()
    }
    non_text_columns = [
        col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != text
    ]
    dedup_window = Window.partitionBy(*keys).orderBy(
        xxhash64(to_json(struct(*non_text_columns)))
    )
    # Spark drops duplicate rows before the shuffle, and the join then reuses that shuffle.
    numbered = docs.withColumns(keys).withColumn(
        row_number_col, row_number().over(dedup_window)
    )
    id_key, variant_key = map(col, keys)
    flagged = left_join_lookup(
        numbered.filter(col(row_number_col) == 1),
        representatives,
        doc_id=id_key,
        variant=variant_key,
    )
    return flagged.filter(keep_col).drop(keep_col, row_number_col, *keys)


def _cluster_near_duplicates(
    docs: DataFrame,
    threshold: float,
    shingle_words: int,
    doc_id: str,
    text: str,
    tile_shingles: int,
    layout: PartitionLayout,
) -> DataFrame:
    """Return each row's link count and the key of its component's representative (``first``)."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie in (0, 1] and shingle_words must be positive"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    with RepeatedFingerprints(
        docs, doc_id, text, partial(_extract_shingles, length=shingle_words), layout
    ) as shared_shingles:
        profiles = checkpoint_and_cleanup(
            shared_shingles.map(
                partial(_build_profiles, least=min_similarity), _PROFILE_SCHEMA
            )
        )
    row_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "variant")
    classes = checkpoint_and_cleanup(
        profiles.filter(isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.min("row").alias("node"),
            F.min(row_key).alias("first"),
            count("*").alias("copies"),
            *(
                any_value(name).alias(name)
                for name in ("n_shingles", "shingles", "cells")
            ),
        )
    )
    edges = checkpoint_and_cleanup(
        _assign_tiles(classes, tile_shingles)
        .groupBy("cell", "low", "high")
        .applyInArrow(
            lambda tile: _search_tile(tile, min_similarity),
            "node long, root long, links long",
        )
    )
    components = connected_components(edges.select("node", "root"))
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    clustered_classes = checkpoint_and_cleanup(
        classes.join(components, "node", "left")
        .join(link_counts, "node", "left")
        .select(
            "digest",
            "first",
            coalesce("root", "node").alias("root"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    representatives = checkpoint_and_cleanup(
        clustered_classes.groupBy("root").agg(F.min("first").alias("first"))
    )
    class_results = left_join_lookup(
        clustered_classes, representatives, root=col("root")
    )
    # Give each row without a class a unique join key to avoid skew on null digests.
    joined = left_join_lookup(
        profiles, class_results, digest=coalesce("digest", unhex(F.hex("row")))
    )
    return joined.withColumns(
        {"first": coalesce("first", row_key), "n_links": coalesce("n_links", lit(0))}
    )


def _extract_shingles(
    number: int, documents: pa.RecordBatch, texts: pa.Array, length: int
) -> Block:
    """Extract the distinct shingles of each text. A slot is a text's index within its block."""
    words = Words.split(pc.ascii_lower(texts))
    padded, starts = words.spaced(gap=length - 1)
    counts = words.counts()
    counts = np.maximum(counts - length + 1, counts > 0)
    keys = window_fingerprints(padded, length)[concat_ranges(starts, counts)]
    slots = lengths_to_segment_ids(counts)
    postings = hash_combine(keys, slots.view(np.uint64))
    order = np.argsort(postings)
    distinct_indices = order[find_run_starts(postings[order])]
    keys = keys[distinct_indices]
    slots = slots[distinct_indices]
    sizes = pa.array(np.bincount(slots, minlength=len(texts)))
    entries = Entries.of(number, keys, slots, owner=number * BLOCK_ROWS + slots)
    return Block(number, documents.append_column("n_shingles", sizes), entries)


def _build_profiles(block: Block, least: Fraction) -> pa.Table:
    """Build one row per document with its class digest, shared shingles and cells.

    These three columns are null for documents that cannot reach the minimum similarity ``least``.
    """
    entries = block.entries.take(
        np.argsort(block.entries.slot.astype(np.uint16), kind="stable")
    )
    sizes = block.documents["n_shingles"].to_numpy()
    shared_counts = np.bincount(entries.slot, minlength=len(sizes))
    offsets = lengths_to_offsets(shared_counts)
    row_ids = block.number * BLOCK_ROWS + np.arange(len(sizes))
    prefix_lengths = shared_counts + sizes * -least.numerator // least.denominator + 1
    can_share_class = _meets_jaccard_threshold(shared_counts, sizes, sizes, least)
    digests, shingles, cells = ([None] * len(sizes) for _ in range(3))
    for slot in np.flatnonzero((prefix_lengths > 0) & (sizes > 0)):
        doc_slice = slice(offsets[slot], offsets[slot + 1])
        rarest = np.argsort(entries.times[doc_slice], kind="stable")[
            : prefix_lengths[slot]
        ]
        cells[slot] = np.unique(entries.owner[doc_slice][rarest])
        shingles[slot] = entries.key[doc_slice].tobytes()
        # Documents with the same size and shared shingles share a class only if they would match.
        class_key = (
            np.append(sizes[slot], entries.key[doc_slice])
            if can_share_class[slot]
            else row_ids[[slot]]
        )
        digests[slot] = hashlib.blake2b(class_key, digest_size=16).digest()
    profile_columns = {
        "row": pa.array(row_ids),
        "digest": pa.array(digests, pa.binary()),
        "shingles": pa.array(shingles, pa.binary()),
        "cells": pa.array(cells, pa.list_(pa.int64())),
    }
    return pa.table(
        dict(zip(block.documents.schema.names, block.documents.columns))
        | profile_columns
    )


def _assign_tiles(classes: DataFrame, tile_shingles: int) -> DataFrame:
    """Hash each cell's classes into parts and replicate them to one tile per pair of parts."""
    members = classes.drop("digest", "first").withColumn("cell", explode("cells"))
    load = F.sum(greatest("n_shingles", lit(_MIN_LOAD)))
    cell_stats = members.groupBy("cell").agg(
        count("*").alias("classes"), load.alias("load")
    )
    num_parts = F.least("classes", ceil(col("load") / tile_shingles)).alias("parts")
    tiled = (
        members.join(
            checkpoint_and_cleanup(
                cell_stats.filter(col("classes") > 1).select("cell", num_parts)
            ),
            "cell",
        )
        .withColumn("part", pmod(xxhash64("node"), col("parts")))
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .withColumns(
            {"low": F.least("part", "other"), "high": greatest("part", "other")}
        )
    )
    # Tiles are expensive to process relative to their size, so stop AQE from coalescing partitions.
    return tiled.repartition(
        get_shuffle_partitions(classes.sparkSession), "cell", "low", "high"
    )


def _search_tile(tile: pa.Table, least: Fraction) -> pa.Table:
    """Return the linked row count and local component root of each matched class in the tile."""
    tile = tile.sort_by(
        [("part", "ascending"), ("n_shingles", "ascending"), ("node", "ascending")]
    )
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    nodes, sizes, copies = (
        tile[name].to_numpy() for name in ("node", "n_shingles", "copies")
    )
    index = InvertedIndex(
        [np.frombuffer(shingles, np.int64) for shingles in tile["shingles"].to_pylist()]
    )
    low_part_size = int(np.count_nonzero(tile["part"].to_numpy() == low))
    min_size = int(sizes.min())
    link_counts = np.zeros(len(tile), np.int64)
    roots = nodes.copy()
    seen_by_cell: dict[int, int] = defaultdict(int)
    for query, cells in enumerate(tile["cells"].to_pylist()):
        num_candidates = (
            query if low == high else low_part_size * (query >= low_part_size)
        )
        candidate_mask = (1 << num_candidates) - 1
        # Count a pair that shares several cells only in the first of them.
        for earlier_cell in cells[: cells.index(cell)]:
            candidate_mask &= ~seen_by_cell[earlier_cell]
            seen_by_cell[earlier_cell] |= 1 << query
        if not candidate_mask:
            continue
        size = int(sizes[query])
        min_overlap = math.ceil(
            max(least * size, least / (1 + least) * (size + min_size))
        )
        matches, overlaps = index.search(query, min_overlap, candidate_mask)
        matches = matches[
            _meets_jaccard_threshold(overlaps, sizes[matches], size, least)
        ]
        link_counts[matches] += copies[query]
        link_counts[query] += copies[matches].sum()
        roots_to_merge = np.unique(roots[np.append(matches, query)])
        for root in roots_to_merge[1:]:
            roots[roots == root] = roots_to_merge[0]
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _meets_jaccard_threshold(overlap, size, other_size, least: Fraction) -> np.ndarray:
    return (
        overlap * least.denominator >= (size + other_size - overlap) * least.numerator
    )
