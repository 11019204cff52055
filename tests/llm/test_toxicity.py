import random

import numpy as np
import pytest

from quotelake.llm.supervision import Calibration, sample_labelled_texts
from quotelake.llm.toxicity import KneserNey, ToxicityModel
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    random_words,
    with_conflicting_columns,
)

# Made-up insults.
INSULTS = ["grolk", "snerp", "fwump"]
LABELS_SCHEMA = "doc_id long, toxic int"


def rude(chance: random.Random, count: int, insults: list[str] = INSULTS) -> str:
    words = random_words(chance, count) + chance.choices(insults, k=2 + count // 30)
    return " ".join(chance.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(6)
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    rows = [
        (n, (rude if toxic else prose)(rng, rng.randint(20, 150)))
        for n, toxic in labels
    ]
    # Duplicate one toxic text many times. The model must not learn its benign words as toxic.
    duplicate_text = "grolk snerp harmless everyday phrasing about gardens"
    rows += [
        *((n, duplicate_text) for n in range(300, 360)),
        (None, duplicate_text),
        (360, None),
        (361, ""),
    ]
    labels += [*((n, 1) for n in range(300, 362)), (None, 1), (1, None), (2, 1), (3, 0)]
    return ToxicityModel.fit(
        documents(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_kneser_ney_matches_hand_computed_probabilities():
    # Bigram counts over three symbols: (0, 1) occurs 3 times, (0, 2) once and (1, 1) twice.
    base_probs = np.array([0.5, 0.25, 0.25])
    totals = np.array([[4, 2, 0], [0, 2, 1]])
    model = KneserNey.estimate(
        np.array([1, 2, 4]), np.array([3, 1, 2]), *totals, base_probs
    )
    continuation = np.array([0, 1.25 / 3, 0.25 / 3]) + 0.5 * base_probs
    conditional_probs = [
        model.probability(np.full(3, context), np.arange(3)) for context in range(3)
    ]
    assert conditional_probs[0] == pytest.approx(
        np.array([0, 2.25, 0.25]) / 4 + 1.5 / 4 * continuation
    )
    assert conditional_probs[2] == pytest.approx(continuation)
    assert np.sum(conditional_probs, axis=1) == pytest.approx(1)
    pruned = KneserNey.estimate(np.array([1, 4]), np.array([3, 2]), *totals, base_probs)
    expected = np.array([0, 2.25, 0]) / 4 + 1.75 / 4 * continuation
    assert pruned.probability(np.zeros(3, int), np.arange(3)) == pytest.approx(expected)


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(7)
    rows = [(n % 2, (rude if n % 2 else prose)(rng, 10 * n + 10)) for n in range(40)]
    rows += [(1, rude(rng, 100_000)), (0, prose(rng, 100_000))]
    rows += [(1, rude(rng, 50, ["GROLKISH!", "Snerps,"]))]
    rows += [(0, "harmless everyday phrasing about gardens")]
    assert all(
        row.predicted == row.doc_id
        for row in model.score(documents(spark, rows)).collect()
    )


def test_flags_consecutive_insults_unseen_in_training(spark):
    rng = random.Random(8)

    def make_text_with_isolated_insults() -> str:
        return " ".join(
            f"{prose(rng, 30)} {insult} {prose(rng, 9)}" for insult in INSULTS
        )

    labels = [(n, int(n % 5 == 0)) for n in range(1500)]
    rows = [
        (n, make_text_with_isolated_insults() if toxic else prose(rng, 120))
        for n, toxic in labels
    ]
    model = ToxicityModel.fit(
        documents(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    toxic_texts = [
        "grolk " * 40,
        "grolk snerp fwump " * 9,
        f"{prose(rng, 80)} {'snerp ' * 15}",
    ]
    actual = model.score(documents(spark, list(enumerate(toxic_texts)))).collect()
    assert [row.predicted for row in actual] == [1, 1, 1]


def test_distinguishes_toxic_stem_from_benign_words_with_same_prefix(spark):
    rng = random.Random(9)

    def make_inflected_text(toxic: int) -> str:
        stem = "blorfgrok" if toxic else "blorfnice"
        words = random_words(rng, 60) + [
            f"{stem}{rng.getrandbits(40)}" for _ in range(3)
        ]
        return " ".join(rng.sample(words, len(words)))

    labels = [(n, int(n % 4 == 0)) for n in range(240)]
    docs_df = documents(spark, [(n, make_inflected_text(toxic)) for n, toxic in labels])
    model = ToxicityModel.fit(
        docs_df, spark.createDataFrame(labels[:200], LABELS_SCHEMA)
    )
    actual = (
        model.score(docs_df)
        .filter("doc_id >= 200")
        .select("doc_id", "predicted")
        .collect()
    )
    assert sorted(actual) == labels[200:]


def test_vocabulary_excludes_spuriously_correlated_words(spark):
    rng = random.Random(11)

    def make_repetitive_text(toxic: int) -> str:
        rare_word_runs = [f"w{rng.randrange(4000)} " * 10 for _ in range(12)]
        return f"{''.join(rare_word_runs)} {(rude if toxic else prose)(rng, 20)}"

    labels = [(n, int(n % 10 == 0)) for n in range(2000)]
    docs_df = documents(
        spark, [(n, make_repetitive_text(toxic)) for n, toxic in labels]
    )
    model = ToxicityModel.fit(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    benign_df = documents(spark, [(n, f"w{n} " * 10) for n in range(4000)])
    assert model.score(benign_df).filter("predicted = 1").count() == 0


def test_scores_blank_texts_null_ids_and_duplicates(spark, model):
    rows = [
        *enumerate(BLANK_TEXTS),
        (None, "you grolk"),
        (5, "you grolk"),
        (5, "you grolk"),
    ]
    actual = model.score(
        with_conflicting_columns(documents(spark, rows), "score", "label")
    ).collect()
    assert [(row.score, row.predicted) for row in actual[:3]] == [(0.0, 0)] * 3
    assert 0.3 < actual[3].score == actual[4].score == actual[5].score <= 1
    assert_columns_preserved(actual[0], "label")


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_score_is_zero_without_toxic_training_examples(spark, labels):
    docs_df = documents(spark, [(1, "you grolk")])
    model = ToxicityModel.fit(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert model.score(docs_df).first().score == 0
    assert model.score(documents(spark, [])).collect() == []


def test_labelled_sample_respects_size_limit(spark):
    docs_df = documents(spark, [(n, "text") for n in range(1000)])
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(1000)], LABELS_SCHEMA)
    assert sample_labelled_texts(docs_df, labels_df, 30, "doc_id", "text").count() == 30


def test_calibration_recovers_label_rates_and_is_non_decreasing():
    raw_scores = np.array([0.0, 0.0, 2.0, 2.0])
    labels = np.array([0, 1, 0, 1])
    calibration = Calibration.fit(
        raw_scores, labels, np.array([900, 100, 200, 800]), default=0
    )
    assert calibration(np.array([0.0, 2.0])) == pytest.approx([0.1, 0.8], abs=0.005)
    assert (
        Calibration.fit(raw_scores, labels, np.array([1, 9, 9, 1]), default=0).slope
        == 0
    )


def test_calibration_loss_matches_hand_computed_value():
    raw_scores = np.array([0.0, 1.0, 1.0])
    labels = np.array([0, 1, 0])
    counts = np.array([2, 3, 1])
    loss = Calibration(np.log(3), 0.0).loss(raw_scores, labels, counts)
    assert loss == pytest.approx(-np.log(0.5**2 * 0.75**3 * 0.25))
