"""Vectorised tokenisation of texts into arrays of byte offsets and 64-bit word fingerprints."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_replace,
    trim,
)

from quotelake.llm.arrays import (
    slice_by_budget,
    hash_combine,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    mix64,
)

# Word delimiters: space and the control characters from tab to carriage return.
WHITESPACE = r"\x20\x09-\x0D"
BLOCK_BYTES = 4 << 20
BLOCK_ROWS = 1 << 16

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_IS_TOKEN_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def to_valid_utf8(col_name: str) -> Column:
    """Cast a column to string and replace invalid UTF-8, as required by ``Words.normalised``."""
    return make_valid_utf8(col(col_name).cast("string"))


def word_count(text: Column) -> Column:
    """Count the whitespace-delimited words in a text. Return 0 for null."""
    return coalesce(regexp_count(text, lit(f"[^{WHITESPACE}]+")), lit(0)).cast("long")


def normalise_whitespace(text: Column) -> Column:
    """Collapse whitespace runs to a single space and trim. Return an empty string for null."""
    pattern = rf"[{WHITESPACE}]{{2,}}|[\x09-\x0D]"
    return trim(regexp_replace(coalesce(text, lit("")), pattern, " "))


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Split a batch into blocks of whole texts to bound memory usage per block."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return slice_by_budget(
        np.maximum(lengths, block_bytes // BLOCK_ROWS + 1), block_bytes
    )


def make_text_udf(
    func: Callable[..., pa.Array], result_type: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` blockwise to texts and any additional columns."""

    def apply_by_block(*columns: pa.Array) -> pa.Array:
        slices = iter_block_slices(columns[0], block_bytes)
        return pa.concat_arrays(
            [func(*(column[block] for column in columns)) for block in slices]
        )

    return arrow_udf(apply_by_block, result_type)


@dataclass(frozen=True)
class Words:
    """A tokenised block of texts. Null texts have no words."""

    data: np.ndarray  # the UTF-8 bytes of all texts, each followed by a line feed
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenise on whitespace without normalising."""
        data, offsets = _concat_text_bytes(texts)
        in_token = (data > 32) | (data < 9) | ((data > 13) & (data < 32))
        boundaries = np.flatnonzero(np.diff(in_token, prepend=False))
        return cls(data, offsets, boundaries[::2], boundaries[1::2])

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """Tokenise into lowercase alphanumeric runs, with one token per Han or kana character."""
        data, offsets = _concat_text_bytes(pc.utf8_lower(texts))
        in_token = _IS_TOKEN_BYTE[data]
        lead_offsets = np.flatnonzero(data >= 0xC2)
        prefix = data[lead_offsets].astype(np.int32) << 8 | data[lead_offsets + 1]
        # Classify by UTF-8 prefix: Latin-1 symbols, general and CJK punctuation, and kana and Han.
        symbols = lead_offsets[prefix < 0xC300]
        punctuation = lead_offsets[np.isin(prefix, (0xE280, 0xE281, 0xE380))]
        ideographs = lead_offsets[(prefix > 0xE380) & (prefix < 0xEA00)]
        in_token[symbols[:, None] + np.arange(2)] = False
        in_token[punctuation[:, None] + np.arange(3)] = False
        is_boundary = np.diff(in_token, prepend=False)
        is_boundary[ideographs] = is_boundary[ideographs + 3] = True
        boundaries = np.flatnonzero(is_boundary)
        start_indices = np.flatnonzero(in_token[boundaries])
        return cls(
            data, offsets, boundaries[start_indices], boundaries[start_indices + 1]
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(np.searchsorted(self.starts, self.text_offsets))

    def fingerprints(self) -> np.ndarray:
        return fingerprints(self.data, self.starts, self.ends)

    def spaced(self, gap: int) -> tuple[np.ndarray, np.ndarray]:
        """Return fingerprints padded with ``gap`` zeros around each text, and the text offsets."""
        counts = self.counts()
        offsets = lengths_to_offsets(counts + gap) + gap
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], counts)] = self.fingerprints()
        return padded, offsets[:-1]


def fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges of any length, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix64(uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(stop - start, 8)])

    lengths = ends - starts
    hashes = hash_chunks(starts, ends)
    long_ranges = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_ranges] - 1) // 8
    range_ids = long_ranges[lengths_to_segment_ids(tail_counts)]
    chunk_ids = concat_ranges(1, tail_counts)
    tail_hashes = hash_combine(
        hash_chunks(starts[range_ids] + 8 * chunk_ids, ends[range_ids]),
        chunk_ids.view(np.uint64),
    )
    hashes[long_ranges] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_counts)[:-1]
    )
    return mix64(hashes + lengths.view(np.uint64))


def window_fingerprints(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the fingerprint of every full sliding window of ``length`` words."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = hash_combine(hashes[:-step], hashes[step:])
        window_size += step
    return hashes


def build_span_lists(
    num_texts: int, text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Group spans into one list per text. The input must be sorted by ``text_ids``."""
    return build_list_array(
        num_texts,
        text_ids,
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
    )


def build_list_array(
    num_texts: int, text_ids: np.ndarray, values: pa.Array
) -> pa.Array:
    """Group values into one list per text. The input must be sorted by ``text_ids``."""
    offsets = lengths_to_offsets(np.bincount(text_ids, minlength=num_texts))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    empty, line_feed = (pa.scalar(text, pa.large_binary()) for text in (b"", b"\n"))
    filled = texts.cast(pa.large_binary()).fill_null(empty)
    _, offsets, data = pc.binary_join_element_wise(filled, empty, line_feed).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets
