"""Toxicity scoring using the likelihood ratio of two Kneser-Ney bigram models, one per class.

Toxic examples are scarce, so a full-vocabulary model would mostly measure which class happened to
contain a rare word. Each word is therefore mapped to its most discriminative form (the word itself
or one of its stems), provided the difference between the classes is significant. All other words
map to one shared out-of-vocabulary (OOV) symbol. The probability of a specific word given that
symbol is the same for both classes, so it cancels in the ratio. Unseen bigrams back off to the
per-class continuation counts, which in turn back off to the pooled counts of both classes.

The OOV symbol represents many different words, so each occurrence of a bigram containing it counts
as a separate type. Counting it as a single type would leave most of the backoff mass to the
discriminative words, and the non-toxic model would give a run of insults a higher likelihood than
the toxic model does.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    desc,
    least,
    lit,
    log,
    pmod,
    posexplode,
    when,
)

from quotelake.llm.arrays import (
    hash_combine,
    binary_search,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_run_starts,
    mix64,
)
from quotelake.llm.frames import checkpoint_and_cleanup, with_struct_fields
from quotelake.llm.supervision import Calibration, sample_labelled_texts
from quotelake.llm.words import (
    Words,
    iter_block_slices,
    fingerprints,
    make_text_udf,
    to_valid_utf8,
    window_fingerprints,
)

_DISCOUNT = 0.75
# No single stem length suits all languages. Ties between stems go to the longest.
_STEM_BYTES = (12, 10, 8, 7, 6, 5, 4)
# Added to the word count so that a single word cannot dominate the score of a very short text.
_LENGTH_PRIOR = 20
# Chi-square critical values for p = 1e-3, 1e-4, 1e-5 and 1e-7. Small training sets need a lenient
# threshold to learn anything; large ones do better with a strict one that excludes spurious terms.
_SIGNIFICANCE_THRESHOLDS = (10.83, 15.14, 19.51, 28.37)
_NUM_FOLDS = 4
# Model i holds out fold i. The last index matches no fold, so that model trains on all texts.
_MODEL_INDICES = range(_NUM_FOLDS + 1)
_SHARED, _TEXT_START, _FIRST_TERM = range(3)
# Each word expands to several forms, so a block uses many times its input size in memory.
_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class KneserNey:
    """An interpolated Kneser-Ney bigram model, keyed by ``context * vocab_size + symbol``."""

    bigrams: np.ndarray
    discounted: np.ndarray
    backoff: np.ndarray
    continuation: np.ndarray

    @classmethod
    def estimate(
        cls,
        bigrams: np.ndarray,
        counts: np.ndarray,
        context_totals: np.ndarray,
        continuation_counts: np.ndarray,
        base_probs: np.ndarray,
        type_counts: np.ndarray | int = 1,
    ) -> "KneserNey":
        """Estimate a smoothed model from sorted bigrams and their counts.

        For each symbol, ``context_totals`` counts the bigrams that start with it,
        ``continuation_counts`` counts the distinct bigrams that end with it, and ``base_probs`` is
        the final backoff probability. Each bigram is discounted once per type it represents, as
        given by ``type_counts``. The probability mass of omitted bigrams goes to the backoff.
        """
        context = bigrams // len(base_probs)
        discounted = (counts - _DISCOUNT * type_counts) / context_totals[context]
        backoff = 1 - np.bincount(context, discounted, len(base_probs))
        class_probs = np.maximum(continuation_counts - _DISCOUNT, 0) / max(
            continuation_counts.sum(), 1
        )
        return cls(
            bigrams,
            discounted,
            backoff,
            class_probs + (1 - class_probs.sum()) * base_probs,
        )

    def probability(self, context: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        indices = binary_search(self.bigrams, context * len(self.backoff) + symbol)
        return (
            np.append(self.discounted, 0)[indices]
            + self.backoff[context] * self.continuation[symbol]
        )


@dataclass(frozen=True)
class Vocabulary:
    """Sorted fingerprints of the discriminative words and stems, with their G statistics."""

    terms: np.ndarray
    evidence: np.ndarray

    def __len__(self) -> int:
        return _FIRST_TERM + len(self.terms)

    def symbols(self, forms: np.ndarray) -> np.ndarray:
        """Map each word (a row of ``forms``) to the symbol of its highest-scoring form, or OOV."""
        matches = binary_search(self.terms, forms)
        best_match = matches[
            np.arange(len(matches)), np.append(self.evidence, 0)[matches].argmax(axis=1)
        ]
        return np.where(best_match < 0, _SHARED, _FIRST_TERM + best_match)


@dataclass(frozen=True)
class ClassModels:
    vocabulary: Vocabulary
    ordinary: KneserNey
    toxic: KneserNey

    def log_ratios(self, terms: "_Terms") -> np.ndarray:
        """Return each text's length-normalised log-likelihood ratio of toxic to non-toxic."""
        bigrams = terms.bigrams(self.vocabulary.symbols(terms.forms))
        ratios = np.log(
            self.toxic.probability(*bigrams) / self.ordinary.probability(*bigrams)
        )
        totals = np.bincount(
            lengths_to_segment_ids(terms.counts), ratios, len(terms.counts)
        )
        return totals / (terms.counts + _LENGTH_PRIOR)


@dataclass(frozen=True)
class ToxicityModel:
    models: ClassModels
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        doc_id: str = "doc_id",
        text: str = "text",
        max_labels: int = 1_000_000,
        max_terms: int = 100_000,
        max_bigrams: int = 1_000_000,
    ) -> "ToxicityModel":
        """Train on at most ``max_labels`` documents from ``labels`` (id, 1 if toxic else 0).

        Null and conflicting labels are ignored, and texts are deduplicated. Spark aggregates the
        counts and returns the ``max_terms`` most discriminative terms and the ``max_bigrams`` most
        frequent bigrams; rarer ones contribute through the backoff. Cross-validation selects the
        significance threshold and the calibration curve that maps ratios to probabilities. If
        there are no toxic examples, every score is 0.
        """
        examples = checkpoint_and_cleanup(
            _deduplicate_by_minhash(
                sample_labelled_texts(docs, labels, max_labels, doc_id, text)
            )
        )
        models = _fit_class_models(
            examples, _build_vocabularies(examples, max_terms), max_bigrams
        )
        models_by_level = list(batched(models, len(_MODEL_INDICES)))
        best_level, calibration = _cross_validate(
            examples, [group[:_NUM_FOLDS] for group in models_by_level]
        )
        return cls(models_by_level[best_level][_NUM_FOLDS], calibration)

    def score(
        self, docs: DataFrame, threshold: float = 0.3, *, text: str = "text"
    ) -> DataFrame:
        """Add ``log_ratio``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``).

        The score depends only on the full text, so identical texts get identical scores. Null
        texts and texts without words score 0. Runs in a single pass with no shuffle.
        """
        models = self.models
        calibration = self.calibration

        def score_block(texts: pa.Array) -> pa.Array:
            terms = _Terms.of(texts)
            ratios = models.log_ratios(terms)
            scores = np.where(terms.counts > 0, calibration(ratios), 0.0)
            return pa.StructArray.from_arrays([ratios, scores], ["log_ratio", "score"])

        result_schema = "log_ratio double, score double"
        score_struct = make_text_udf(score_block, result_schema, _BLOCK_BYTES)(
            to_valid_utf8(text)
        )
        predicted = (col("score") >= threshold).cast("int")
        return with_struct_fields(docs, score_struct).withColumn("predicted", predicted)


@dataclass(frozen=True)
class _Terms:
    """The dictionary-encoded words of a block of texts."""

    forms: (
        np.ndarray
    )  # one row per distinct word: fingerprints of its stems and the full word
    words: np.ndarray  # row index into forms for each word occurrence
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Terms":
        words = Words.normalised(texts)
        encoded = pa.array(words.fingerprints()).dictionary_encode()
        word_hashes = encoded.dictionary.to_numpy()
        word_ids = encoded.indices.to_numpy()
        starts, ends = np.empty((2, len(word_hashes)), np.int64)
        starts[word_ids], ends[word_ids] = words.starts, words.ends
        stem_ends = (np.minimum(starts + length, ends) for length in _STEM_BYTES)
        stem_hashes = [
            mix64(fingerprints(words.data, starts, end)) for end in stem_ends
        ]
        return cls(
            np.column_stack([*stem_hashes, word_hashes]).view(np.int64),
            word_ids,
            words.counts(),
        )

    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct forms, plus the text and form indices of each distinct posting."""
        unique_forms, form_ids = np.unique(self.forms, return_inverse=True)
        text_ids, word_ids = _distinct_pairs(
            lengths_to_segment_ids(self.counts), self.words
        )
        return unique_forms, *_distinct_pairs(
            text_ids[:, None], form_ids.reshape(self.forms.shape)[word_ids]
        )

    def bigrams(self, word_to_symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the preceding and current symbol for each word occurrence."""
        symbols = word_to_symbol[self.words]
        contexts = np.roll(symbols, 1)
        contexts[lengths_to_offsets(self.counts)[:-1][self.counts > 0]] = _TEXT_START
        return contexts, symbols


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first << 32 | second, axis=None)
    return np.divmod(pairs[find_run_starts(pairs)], 1 << 32)


def _count_by_key(
    columns: list[np.ndarray], weights: np.ndarray | None = None
) -> list[np.ndarray]:
    """Group by small-integer columns and return the keys and their optionally weighted counts."""
    shape = [column.max(initial=0) + 1 for column in columns]
    keys, group_ids = np.unique(
        np.ravel_multi_index(columns, shape), return_inverse=True
    )
    return [
        *map(np.array, np.unravel_index(keys, shape)),
        np.bincount(group_ids, weights).astype(np.int64),
    ]


def _deduplicate_by_minhash(examples: DataFrame) -> DataFrame:
    """Keep one text per MinHash signature and label, so duplicates don't inflate significance."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        padded, starts = Words.normalised(texts).spaced(gap=3)
        shingles = window_fingerprints(padded, 3)
        in_text = padded[: len(shingles)] != 0
        sentinel = np.iinfo(np.uint64).max
        min_hashes = [
            np.minimum.reduceat(np.where(in_text, hashes, sentinel), starts)
            for hashes in (shingles, mix64(shingles))
        ]
        return pa.array(hash_combine(*min_hashes).view(np.int64))

    signature = make_text_udf(compute_signatures, "long", _BLOCK_BYTES)("text")
    with_signature = examples.withColumn("signature", signature)
    deduplicated = with_signature.groupBy("signature", "label").agg(
        F.min("text").alias("text")
    )
    return deduplicated.select(
        "text", "label", pmod("signature", lit(_NUM_FOLDS)).alias("fold")
    )


def _iter_example_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_Terms, np.ndarray, np.ndarray]]:
    for batch in batches:
        for block in (
            batch[block_slice]
            for block_slice in iter_block_slices(batch["text"], _BLOCK_BYTES)
        ):
            yield _Terms.of(block["text"]), block["label"].to_numpy(), block[
                "fold"
            ].to_numpy()


def _build_vocabularies(examples: DataFrame, max_terms: int) -> list[Vocabulary]:
    """Select terms whose document frequency differs by class, per significance level and model."""
    count_cols = [
        f"fold{fold}_label{label}" for fold in range(_NUM_FOLDS) for label in (0, 1)
    ]

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for terms, labels, folds in _iter_example_blocks(batches):
            forms, text_ids, form_ids = terms.postings()
            col_ids = (2 * folds + labels)[text_ids]
            counts = np.bincount(
                col_ids * len(forms) + form_ids, minlength=len(count_cols) * len(forms)
            )
            yield pa.record_batch(
                [forms, *counts.reshape(len(count_cols), -1)], ["term", *count_cols]
            )

    doc_freqs = examples.mapInArrow(
        count_doc_freqs, ", ".join(f"{c} long" for c in ["term", *count_cols])
    )
    sum_exprs = [coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols]
    doc_freqs = checkpoint_and_cleanup(doc_freqs.groupBy("term").agg(*sum_exprs))
    totals = doc_freqs.agg(*sum_exprs).first()

    def g_statistic(model_id: int) -> Column:
        """Compute the G statistic of a term's counts in the two classes."""
        train_cols = [
            [count_cols[2 * f + label] for f in range(_NUM_FOLDS) if f != model_id]
            for label in (0, 1)
        ]
        observed = [sum(map(col, cols)) for cols in train_cols]
        class_totals = [sum(totals[name] for name in cols) for cols in train_cols]
        return 2 * sum(
            when(
                n > 0, n * log(n / sum(observed) * (sum(class_totals) / max(total, 1)))
            ).otherwise(0.0)
            for n, total in zip(observed, class_totals)
        )

    max_score = array_max("evidence")
    top_terms = (
        doc_freqs.select(
            "term", array(*map(g_statistic, _MODEL_INDICES)).alias("evidence")
        )
        .filter(max_score >= min(_SIGNIFICANCE_THRESHOLDS))
        .orderBy(max_score.desc(), "term")
        .take(max_terms)
    )
    terms = np.array([term for term, _ in sorted(top_terms)], np.int64)
    scores_by_model = (
        np.array([scores for _, scores in sorted(top_terms)])
        .reshape(-1, len(_MODEL_INDICES))
        .T
    )
    return [
        Vocabulary(terms[scores >= threshold], scores[scores >= threshold])
        for threshold in _SIGNIFICANCE_THRESHOLDS
        for scores in scores_by_model
    ]


def _fit_class_models(
    examples: DataFrame, vocabularies: list[Vocabulary], max_bigrams: int
) -> list[ClassModels]:
    """Count bigrams for all models in one pass and apply Kneser-Ney smoothing."""
    columns = ["model", "label", "context", "symbol", "times"]
    all_terms = np.unique(
        np.concatenate([vocabulary.terms for vocabulary in vocabularies])
    )

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for terms, labels, folds in _iter_example_blocks(batches):
            # Pre-aggregate over the words in any vocabulary, then regroup by each model's symbols.
            in_vocab = (binary_search(all_terms, terms.forms) >= 0).any(axis=1)
            word_ids = terms.bigrams(
                np.where(in_vocab, _FIRST_TERM + in_vocab.cumsum() - 1, _SHARED)
            )
            group_keys = [np.repeat(column, terms.counts) for column in (folds, labels)]
            fold, label, *word_ids, counts = _count_by_key([*group_keys, *word_ids])
            for model_id, vocabulary in enumerate(vocabularies):
                symbols = np.append(
                    range(_FIRST_TERM), vocabulary.symbols(terms.forms[in_vocab])
                )
                is_train = fold != model_id % len(_MODEL_INDICES)
                model_counts = _count_by_key(
                    [label[is_train], *(symbols[ids[is_train]] for ids in word_ids)],
                    counts[is_train],
                )
                yield pa.record_batch(
                    [np.full(len(model_counts[0]), model_id), *model_counts], columns
                )

    bigram_counts = examples.mapInArrow(
        count_bigrams, ", ".join(f"{name} long" for name in columns)
    )
    bigram_counts = checkpoint_and_cleanup(
        bigram_counts.groupBy(columns[:-1]).agg(F.sum("times").alias("times"))
    )
    has_oov = least("context", "symbol") == _SHARED
    type_count = when(has_oov, col("times")).otherwise(1)
    bigram_counts = bigram_counts.withColumn("types", type_count)
    pooled_counts = bigram_counts.groupBy("model", "context", "symbol").agg(
        F.sum("times").alias("times")
    )
    tables = [
        bigram_counts.orderBy(desc("times"), *columns[:-1]).limit(max_bigrams),
        bigram_counts.groupBy("model", "label", "context").agg(F.sum("times")),
        bigram_counts.groupBy("model", "label", "symbol").agg(F.sum("types")),
        pooled_counts.groupBy("model", "symbol").agg(F.sum(type_count)),
    ]
    top_bigrams, context_totals, continuations, pooled_continuations = (
        np.column_stack(t.toArrow().columns) for t in tables
    )

    def select_by_key(table: np.ndarray, *key: int) -> np.ndarray:
        return table[(table[:, : len(key)] == key).all(axis=1), len(key) :].T

    def fit_model(model_id: int, vocabulary: Vocabulary) -> ClassModels:
        base_probs = (
            np.bincount(*select_by_key(pooled_continuations, model_id), len(vocabulary))
            + 0.5
        )
        base_probs /= base_probs.sum()

        def fit_class(label: int) -> KneserNey:
            context, symbol, counts, type_counts = select_by_key(
                top_bigrams, model_id, label
            )
            bigrams, order = np.unique(
                context * len(vocabulary) + symbol, return_index=True
            )
            marginals = (
                np.bincount(*select_by_key(t, model_id, label), len(base_probs))
                for t in (context_totals, continuations)
            )
            return KneserNey.estimate(
                bigrams, counts[order], *marginals, base_probs, type_counts[order]
            )

        return ClassModels(vocabulary, fit_class(0), fit_class(1))

    return [
        fit_model(model_id, vocabulary)
        for model_id, vocabulary in enumerate(vocabularies)
    ]


def _cross_validate(
    examples: DataFrame, models_by_level: list[Sequence[ClassModels]]
) -> tuple[int, Calibration]:
    """Return the index and calibration of the significance level with the lowest held-out loss."""

    def score_out_of_fold(texts: pa.Array, folds: pa.Array) -> pa.Array:
        ratios = np.zeros((len(texts), len(models_by_level)))
        for fold in np.unique(folds):
            in_fold = folds.to_numpy() == fold
            terms = _Terms.of(texts.filter(in_fold))
            ratios[in_fold] = np.column_stack(
                [models[fold].log_ratios(terms) for models in models_by_level]
            )
        return pa.array(list(ratios.round(3)))

    ratios = make_text_udf(score_out_of_fold, "array<double>", _BLOCK_BYTES)(
        "text", "fold"
    )
    scored = examples.select(posexplode(ratios).alias("level", "ratio"), "label")
    histogram = scored.groupBy(scored.columns).count().collect()
    histogram = np.array(sorted(histogram), float).reshape(-1, 4)
    level_histograms = [
        histogram[histogram[:, 0] == level, 1:].T
        for level in range(len(models_by_level))
    ]
    curves = [Calibration.fit(*hist, default=0) for hist in level_histograms]
    best_level = int(
        np.argmin([curve.loss(*hist) for curve, hist in zip(curves, level_histograms)])
    )
    return best_level, curves[best_level]
