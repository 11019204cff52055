"""Score document quality with a conditional random field (CRF) that labels each line good or bad.

Each line is represented by its own surface features and those of the previous and next lines. The
length-weighted mean of the forward-backward marginals gives a document's fraction of good text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, xxhash64

from quotelake.llm.arrays import (
    hash_combine,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_starts,
)
from quotelake.llm.crf import ChainField
from quotelake.llm.frames import checkpoint_and_cleanup, with_struct_fields
from quotelake.llm.supervision import Calibration, sample_labelled_texts
from quotelake.llm.words import Words, fingerprints, build_list_array, make_text_udf

_SPACE, _LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = range(6)
_BYTE_CLASSES = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASSES[:33] = _SPACE
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = _LETTER
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = _CAPITAL
_BYTE_CLASSES[ord("0") : ord("9") + 1] = _DIGIT
_BYTE_CLASSES[list(b".,;:!?'\"()-")] = _PUNCTUATION
_NUM_FEATURES = 14
# Prevents standardisation from amplifying features with near-zero variance in the sample.
_MIN_SCALE = 0.05
# Small blocks bound memory: features take roughly 100 bytes per line, even for a two-byte line.
_BLOCK_BYTES = 1 << 19


@dataclass(frozen=True)
class LineLabeller:
    field: ChainField
    means: np.ndarray
    scales: np.ndarray

    def marginals(self, lines: "Lines") -> np.ndarray:
        design_matrix = _with_neighbour_features(
            (lines.features - self.means) / self.scales, lines.counts
        )
        return self.field.marginals(design_matrix, lines.counts)


@dataclass(frozen=True)
class QualityModel:
    labeller: LineLabeller
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        doc_id: str = "doc_id",
        text: str = "text",
        max_labels: int = 10_000,
        max_lines: int = 100_000,
    ) -> "QualityModel":
        """Train on at most ``max_labels`` ids from ``labels`` (id, 1 for good or 0 for bad).

        Whole texts are sampled in hash order up to a total of ``max_lines`` lines; only their
        features are collected to the driver. Each line inherits its text's label, and texts are
        concatenated in pairs so the CRF also sees label transitions within a sequence. Null and
        conflicting labels are ignored, and examples are deduplicated. If there are no negative
        examples, every non-blank text scores 1.
        """
        examples_df = sample_labelled_texts(
            docs, labels, max_labels, doc_id, text
        ).distinct()
        lines, doc_labels = _sample_lines(examples_df, max_lines)
        means = np.zeros(_NUM_FEATURES)
        scales = np.ones(_NUM_FEATURES)
        if len(doc_labels):
            means = lines.features.mean(axis=0)
            scales = np.maximum(lines.features.std(axis=0), _MIN_SCALE)
        sequence_lengths = np.add.reduceat(
            lines.counts, np.arange(0, len(doc_labels), 2)
        )
        design_matrix = _with_neighbour_features(
            (lines.features - means) / scales, sequence_lengths
        )
        crf = ChainField.fit(
            design_matrix, np.repeat(doc_labels, lines.counts), sequence_lengths
        )
        labeller = LineLabeller(crf, means, scales)
        good_shares = lines.average(labeller.marginals(lines))
        return cls(
            labeller,
            Calibration.fit(
                good_shares, doc_labels, np.ones(len(doc_labels)), default=1
            ),
        )

    def score(
        self, docs: DataFrame, threshold: float = 0.3, *, text: str = "text"
    ) -> DataFrame:
        """Add the ``line_scores``, ``good_share``, ``score`` and ``predicted`` columns.

        ``line_scores`` holds the probability that each non-blank line is good. ``good_share`` is
        their length-weighted mean, ``score`` is that mean calibrated to the labels, and
        ``predicted`` is 1 when ``score >= threshold``. Scores depend only on the full text, so
        identical texts get identical scores. Null or blank texts score 0. Runs in a single pass
        without a shuffle.
        """
        labeller = self.labeller
        calibration = self.calibration

        def score_block(texts: pa.Array) -> pa.Array:
            lines = Lines.of(texts)
            marginals = labeller.marginals(lines)
            good_shares = lines.average(marginals)
            scores = np.where(lines.counts > 0, calibration(good_shares), 0.0)
            line_scores = build_list_array(
                len(texts), lengths_to_segment_ids(lines.counts), pa.array(marginals)
            )
            field_names = ["line_scores", "good_share", "score"]
            return pa.StructArray.from_arrays(
                [line_scores, good_shares, scores], field_names
            )

        result_schema = "line_scores array<double>, good_share double, score double"
        scores_struct = make_text_udf(score_block, result_schema, _BLOCK_BYTES)(
            col(text).cast("string")
        )
        predicted = (col("score") >= threshold).cast("int")
        return with_struct_fields(docs, scores_struct).withColumn(
            "predicted", predicted
        )


@dataclass(frozen=True)
class Lines:
    """Features of the non-blank lines in a batch of texts. The first feature is log line length."""

    features: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        words = Words.split(texts)
        first_word_idx = find_run_starts(
            np.searchsorted(np.flatnonzero(words.data == ord("\n")), words.starts)
        )
        n_words = np.diff(first_word_idx, append=len(words.starts))
        starts = words.starts[first_word_idx]
        ends = words.ends[first_word_idx + n_words - 1]
        line_counts = np.diff(np.searchsorted(starts, words.text_offsets))
        byte_classes = _BYTE_CLASSES[words.data]
        word_hashes = words.fingerprints()
        word_lengths = words.ends - words.starts

        def sqrt_byte_fraction(byte_class: int) -> np.ndarray:
            positions = np.flatnonzero(byte_classes == byte_class)
            byte_counts = np.searchsorted(positions, ends) - np.searchsorted(
                positions, starts
            )
            return np.sqrt(byte_counts / (ends - starts))

        def average_over_words(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, first_word_idx, dtype=np.int64) / n_words

        repeats_previous_word = word_hashes == np.roll(word_hashes, 1)
        repeats_previous_word[first_word_idx] = False
        line_word_keys = np.sort(
            lengths_to_segment_ids(n_words) << 32
            | (word_hashes >> np.uint64(32)).view(np.int64)
        )
        n_distinct_words = np.bincount(
            line_word_keys[find_run_starts(line_word_keys)] >> 32,
            minlength=len(first_word_idx),
        )
        text_line_keys = hash_combine(
            fingerprints(words.data, starts, ends),
            lengths_to_segment_ids(line_counts).view(np.uint64),
        )
        _, inverse_idx, line_frequencies = np.unique(
            text_line_keys, return_inverse=True, return_counts=True
        )
        features = [
            np.log(ends - starts),
            1 / np.sqrt(n_words),
            np.log(average_over_words(word_lengths)),
            *map(sqrt_byte_fraction, (_CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL)),
            average_over_words(word_lengths <= 3),
            average_over_words(byte_classes[words.starts] > _DIGIT),
            average_over_words(repeats_previous_word),
            n_distinct_words / n_words,
            byte_classes[starts] == _CAPITAL,
            byte_classes[ends - 1] == _PUNCTUATION,
            1 / line_frequencies[inverse_idx],
        ]
        return cls(np.column_stack(features), line_counts)

    def average(self, values: np.ndarray) -> np.ndarray:
        """Return each text's length-weighted mean of per-line values, or 0 if it has no lines."""
        text_idx = lengths_to_segment_ids(self.counts)
        lengths = np.exp(self.features[:, 0])
        total_lengths = np.bincount(text_idx, lengths, len(self.counts))
        return np.bincount(text_idx, lengths * values, len(self.counts)) / np.maximum(
            total_lengths, 1.0
        )


def _with_neighbour_features(features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build a design matrix of an intercept and the current, previous and next line's features.

    At a sequence boundary, the line's own features replace those of the missing neighbour.
    """
    line_idx = np.arange(len(features))
    position = concat_ranges(0, lengths)
    prev_idx = line_idx - (position > 0)
    next_idx = line_idx + (position < np.repeat(lengths, lengths) - 1)
    return np.column_stack(
        [np.ones(len(line_idx)), features, features[prev_idx], features[next_idx]]
    )


def _sample_lines(examples_df: DataFrame, max_lines: int) -> tuple[Lines, np.ndarray]:
    """Collect line features and labels for as many examples as fit within ``max_lines``."""

    def extract_features(texts: pa.Array) -> pa.Array:
        lines = Lines.of(texts)
        feature_matrices = np.split(
            lines.features, lengths_to_offsets(lines.counts)[1:-1]
        )
        return pa.array([matrix.tobytes() for matrix in feature_matrices], pa.binary())

    features = make_text_udf(extract_features, "binary", _BLOCK_BYTES)("text").alias(
        "features"
    )
    sample_hash = xxhash64("text", "label").alias("draw")
    features_df = checkpoint_and_cleanup(
        examples_df.select(sample_hash, "label", features)
    )
    features_df = features_df.withColumn(
        "lines", (length("features") / (8 * _NUM_FEATURES)).cast("long")
    )
    features_df = features_df.filter(col("lines").between(1, max_lines))
    line_counts = features_df.select("draw", "lines").toArrow().sort_by("draw")
    sample_size = int(
        np.count_nonzero(np.cumsum(line_counts["lines"].to_numpy()) <= max_lines)
    )
    if sample_size < len(line_counts):
        features_df = features_df.filter(
            col("draw") < line_counts["draw"][sample_size].as_py()
        )
    sample = features_df.toArrow().sort_by("draw")
    features = np.frombuffer(b"".join(sample["features"].to_pylist())).reshape(
        -1, _NUM_FEATURES
    )
    return Lines(features, sample["lines"].to_numpy()), sample["label"].to_numpy()
