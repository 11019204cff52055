"""Deduplicate substrings across documents by iteratively doubling the window length.

A window can only repeat if both of its halves do. All short windows are counted across the corpus,
then pairs of repeated windows are combined into candidates of twice the length and counted again,
until no candidates remain. Only the first level reads the texts; longer windows are identified by
the fingerprints of their two halves, which are compared in full (128 bits).
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit

from quotelake.llm.arrays import (
    hash_combine,
    binary_search,
    merge_windows,
    lengths_to_offsets,
    concat_ranges,
)
from quotelake.llm.frames import (
    left_join_lookup,
    checkpoint_and_cleanup,
    with_struct_fields,
)
from quotelake.llm.tally import (
    Block,
    Entries,
    PartitionLayout,
    RepeatedFingerprints,
    document_key,
)
from quotelake.llm.words import (
    Words,
    build_span_lists,
    make_text_udf,
    window_fingerprints,
)

_SPANS_SCHEMA = (
    "doc_id long, variant long, removed_spans array<struct<start: long, end: long>>"
)
# Much shorter windows repeat by chance in a large corpus, so counting them would prune little.
_MAX_INITIAL_WINDOW_WORDS = 16
_NULL_ID_SENTINEL = np.iinfo(np.int64).max


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = 50,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs in a document with a smaller id.

    Words are compared without normalisation, and windows are matched against the original input.
    Adds ``kept_text`` (whitespace between retained words is preserved), ``n_words``, ``n_removed``
    and ``removed_spans`` (zero-based word indices, end exclusive).

    Null texts have no words and stay null. Repeats within a document, or between rows with the
    same id, are not removed, so duplicate rows get identical results. Rows with a null id are left
    unchanged and cause no removals elsewhere. Texts are never truncated, and empty input produces
    empty output.
    """
    spans_df = docs.sparkSession.createDataFrame([], _SPANS_SCHEMA)
    for length, repeats in _iter_repeats_by_length(
        docs, doc_id, text, min_words, layout
    ):
        # Any longer repeat is fully covered by its windows of this length.
        if length == min_words:
            spans_df = checkpoint_and_cleanup(
                repeats.map(
                    partial(_find_duplicate_spans, length=length), _SPANS_SCHEMA
                ).distinct()
            )
            break
    joined_df = left_join_lookup(docs, spans_df, **document_key(doc_id, text))
    joined_df = joined_df.withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )
    remove_spans_udf = make_text_udf(
        _remove_spans, "kept_text string, n_words long, n_removed long"
    )
    return with_struct_fields(
        joined_df, remove_spans_udf(col(text).cast("string"), "removed_spans")
    )


def find_longest_repeats(
    docs: DataFrame,
    min_words: int = 50,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Add a ``repeat_words`` column to distinguish boilerplate from large-scale copying.

    The value is the largest length of the form ``min_words * 2**k`` at which a window of the
    document occurs again anywhere: in the same document, a duplicate row or another document, even
    one with a null id. It is 0 if no such window exists, including for null and empty texts.
    """
    schema = "doc_id long, variant long, repeat_words long"
    level_dfs = [
        checkpoint_and_cleanup(
            repeats.map(partial(_get_docs_with_repeats, length=length), schema)
        )
        for length, repeats in _iter_repeats_by_length(
            docs, doc_id, text, min_words, layout
        )
        if length >= min_words
    ]
    repeats_df = reduce(
        DataFrame.union, level_dfs, docs.sparkSession.createDataFrame([], schema)
    )
    longest_df = repeats_df.groupBy("doc_id", "variant").agg(
        F.max("repeat_words").alias("repeat_words")
    )
    joined_df = left_join_lookup(
        docs, checkpoint_and_cleanup(longest_df), **document_key(doc_id, text)
    )
    return joined_df.withColumn("repeat_words", coalesce("repeat_words", lit(0)))


def _iter_repeats_by_length(
    docs: DataFrame, doc_id: str, text: str, min_words: int, layout: PartitionLayout
) -> Iterator[tuple[int, RepeatedFingerprints]]:
    """Yield each window length with its repeated windows until no repeats remain.

    Lengths are chosen to include ``min_words``, e.g. 13, 25, 50, 100. For odd lengths, the halves
    overlap by one word. Only the ``min_words`` level tracks document ids.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    pending_lengths = [min_words]
    while pending_lengths[-1] > _MAX_INITIAL_WINDOW_WORDS:
        pending_lengths.append((pending_lengths[-1] + 1) // 2)
    length = pending_lengths.pop()
    fingerprint_fn = partial(
        _fingerprint_all_windows, length=length, ranked=length == min_words
    )
    with RepeatedFingerprints(docs, doc_id, text, fingerprint_fn, layout) as repeats:
        while not repeats.is_empty():
            yield length, repeats
            next_length = pending_lengths.pop() if pending_lengths else 2 * length
            repeats.recount(
                partial(
                    _extend_windows,
                    shift=next_length - length,
                    ranked=next_length == min_words,
                )
            )
            length = next_length


def _fingerprint_all_windows(
    number: int, documents: pa.RecordBatch, texts: pa.Array, length: int, ranked: bool
) -> Block:
    """Fingerprint every window of ``length`` words in a block.

    A slot is a word index within the block. One padding slot separates consecutive texts.
    """
    words = Words.split(texts)
    padded, first_slots = words.spaced(gap=1)
    documents = documents.append_column("first_slot", pa.array(first_slots))
    slots = concat_ranges(first_slots, np.maximum(words.counts() - length + 1, 0))
    keys = window_fingerprints(padded, length)[slots]
    doc_ids = _slots_to_doc_ids(documents, slots) if ranked else 0
    return Block(number, documents, Entries.of(number, keys, slots, doc_ids))


def _extend_windows(block: Block, shift: int, ranked: bool) -> Entries:
    """Build longer candidates from pairs of repeated windows that start ``shift`` words apart."""
    order = np.argsort(block.entries.slot)
    slots = block.entries.slot[order]
    keys = block.entries.key[order].view(np.uint64)
    right_idx = binary_search(slots, slots + shift)
    has_match = right_idx >= 0
    slots = slots[has_match]
    left_keys = keys[has_match]
    right_keys = keys[right_idx[has_match]]
    if not ranked:
        return Entries.of(block.number, hash_combine(left_keys, right_keys), slots)
    doc_ids = _slots_to_doc_ids(block.documents, slots)
    return Entries.of(
        block.number,
        hash_combine(left_keys, right_keys),
        slots,
        doc_ids,
        check=left_keys,
    )


def _slots_to_row_indices(documents: pa.RecordBatch, slots: np.ndarray) -> np.ndarray:
    return np.searchsorted(documents["first_slot"].to_numpy(), slots, "right") - 1


def _slots_to_doc_ids(documents: pa.RecordBatch, slots: np.ndarray) -> np.ndarray:
    return (
        documents["doc_id"]
        .fill_null(_NULL_ID_SENTINEL)
        .to_numpy()[_slots_to_row_indices(documents, slots)]
    )


def _find_duplicate_spans(block: Block, length: int) -> pa.Table:
    """Return documents that share a window with a smaller id, and the word spans to remove."""
    documents = block.documents
    entries = block.entries
    duplicate_slots = entries.slot[
        _slots_to_doc_ids(documents, entries.slot) > entries.owner
    ]
    starts, ends = merge_windows(np.sort(duplicate_slots), length)
    row_indices = _slots_to_row_indices(documents, starts)
    first_slots = documents["first_slot"].to_numpy()[row_indices]
    spans = build_span_lists(
        len(documents), row_indices, starts - first_slots, ends - first_slots
    )
    docs_with_spans = pa.table(
        documents.drop_columns("first_slot").append_column("removed_spans", spans)
    )
    return docs_with_spans.take(np.unique(row_indices)).drop_null()


def _get_docs_with_repeats(block: Block, length: int) -> pa.Table:
    row_indices = np.unique(_slots_to_row_indices(block.documents, block.entries.slot))
    matched_docs = block.documents.drop_columns("first_slot").take(row_indices)
    return pa.table(
        matched_docs.append_column(
            "repeat_words", pa.array(np.full(len(row_indices), length))
        )
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the given word spans and their trailing whitespace from each text."""
    words = Words.split(texts)
    word_counts = words.counts()
    word_offsets = lengths_to_offsets(word_counts)
    kept_texts = texts.cast(pa.binary()).to_pylist()
    removed_counts = np.zeros(len(texts), np.int64)
    for row, row_spans in enumerate(spans.to_pylist()):
        if row_spans:
            text_bytes = kept_texts[row]
            starts = (
                words.starts[word_offsets[row] : word_offsets[row + 1]]
                - words.text_offsets[row]
            )
            word_bounds = [
                bound for span in row_spans for bound in (span["start"], span["end"])
            ]
            byte_bounds = [
                0,
                *np.append(starts, len(text_bytes))[word_bounds],
                len(text_bytes),
            ]
            kept_texts[row] = b"".join(
                text_bytes[start:end]
                for start, end in zip(byte_bounds[::2], byte_bounds[1::2])
            )
            removed_counts[row] = sum(span["end"] - span["start"] for span in row_spans)
    columns = [
        pa.array(kept_texts, pa.binary()).view(pa.string()),
        word_counts,
        removed_counts,
    ]
    return pa.StructArray.from_arrays(columns, ["kept_text", "n_words", "n_removed"])
