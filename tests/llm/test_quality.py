import random
from itertools import pairwise, product

import numpy as np
import pytest

from quotelake.llm.crf import ChainField
from quotelake.llm.quality import QualityModel
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    random_words,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
LENGTHS = np.array([1, 7, 0, 3])


def good_line(chance: random.Random) -> str:
    return prose(chance, chance.randint(8, 30)).capitalize() + "."


def bad_line(chance: random.Random) -> str:
    """Generate a synthetic line of deliberately corrupted text."""
    words = random_words(chance, chance.randint(8, 30))
    return chance.choice(
        [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 20]
    )


def random_text(chance: random.Random, is_good: int, num_lines: int) -> str:
    return "\n".join(
        (good_line if is_good else bad_line)(chance) for _ in range(num_lines)
    )


def random_crf_inputs() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    return rng.normal(size=7), rng.normal(size=(11, 3)), rng.integers(2, size=11)


def make_crf(parameters: np.ndarray) -> ChainField:
    return ChainField(parameters[4:], parameters[:4].reshape(2, 2))


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    rng = random.Random(7)
    labels = [(n, int(n % 4 > 0)) for n in range(200)]
    rows = [(n, random_text(rng, is_good, rng.randint(1, 8))) for n, is_good in labels]
    rows += [
        rows[0],
        (None, "x"),
        (200, None),
        (201, "\n"),
        (202, random_text(rng, 1, 900)),
    ]
    labels += [(200, 1), (201, 0), (202, 1), (None, 0), (1, None), (2, 0)]
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    return QualityModel.fit(documents(spark, rows), labels, max_lines=700)


def test_marginals_and_likelihood_match_brute_force():
    parameters, features, labels = random_crf_inputs()
    crf = make_crf(parameters)
    expected_marginals = []
    expected_loss = 0.0
    for start, end in pairwise(np.cumsum([0, *LENGTHS])):
        emissions = features[start:end] @ crf.weights
        potentials = {
            path: np.exp(
                emissions @ path + sum(crf.transitions[pair] for pair in pairwise(path))
            )
            for path in product((0, 1), repeat=end - start)
        }
        expected_marginals += list(
            np.average(list(potentials), axis=0, weights=list(potentials.values()))
        )
        expected_loss -= np.log(
            potentials[tuple(labels[start:end])] / sum(potentials.values())
        )
    assert crf.marginals(features, LENGTHS) == pytest.approx(expected_marginals)
    assert crf.loss(features, labels, LENGTHS)[0] == pytest.approx(expected_loss)


def test_gradient_matches_finite_differences():
    parameters, features, labels = random_crf_inputs()
    loss, gradient = make_crf(parameters).loss(features, labels, LENGTHS)
    perturbed_losses = [
        make_crf(parameters + d).loss(features, labels, LENGTHS)[0]
        for d in np.eye(7) / 1e6
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) * 1e6, abs=1e-4
    )


def test_classifies_unseen_documents(spark, model):
    rng = random.Random(8)
    rows = [(n % 2, random_text(rng, n % 2, 1 + n // 2)) for n in range(40)]
    rows += [(is_good, random_text(rng, is_good, 10_000)) for is_good in (0, 1)]
    assert all(
        row.predicted == row.doc_id
        for row in model.score(documents(spark, rows)).collect()
    )


def test_mixed_quality_line_scores_are_weighted_by_length(spark, model):
    rng = random.Random(9)
    text = f"{random_text(rng, 1, 5)}\n\n{random_text(rng, 0, 5)}"
    row = model.score(documents(spark, [(1, text)])).first()
    assert min(row.line_scores[:4]) > 0.5 > max(row.line_scores[6:])
    lengths = [len(line.strip().encode()) for line in text.splitlines() if line]
    assert row.good_share == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_scores_blank_texts_null_ids_and_duplicates(spark, model):
    rows = [*enumerate(BLANK_TEXTS), (None, "A line."), (5, "A line."), (5, "A line.")]
    actual = model.score(
        with_conflicting_columns(documents(spark, rows), "score", "label")
    ).collect()
    assert [(row.score, row.predicted, row.line_scores) for row in actual[:3]] == [
        (0.0, 0, [])
    ] * 3
    assert 0 < actual[3].score == actual[4].score == actual[5].score <= 1
    assert_columns_preserved(actual[0], "label")


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_scores_all_documents_as_good_without_negative_examples(spark, labels):
    docs_df = documents(spark, [(1, "any | text")])
    model = QualityModel.fit(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert model.score(docs_df).first().score == 1
    assert model.score(documents(spark, [])).collect() == []
