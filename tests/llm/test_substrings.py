import random
from collections import Counter
from pathlib import Path

import pytest

from quotelake.llm.substrings import find_longest_repeats, remove_duplicate_substrings
from quotelake.llm.tally import PartitionLayout
from quotelake.workspace import get_shared_folder
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
    tokenize,
)


def word_ngrams(text: str | None, length: int) -> list[tuple]:
    words = tokenize(text)
    return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]


def brute_force_substrings(rows: list[tuple], length: int) -> Counter:
    min_doc_id = {}
    for doc_id, text in rows:
        for ngram in word_ngrams(text, length) if doc_id is not None else ():
            min_doc_id[ngram] = min(min_doc_id.get(ngram, doc_id), doc_id)
    results = Counter()
    for doc_id, text in rows:
        ngrams = word_ngrams(text, length) if doc_id is not None else []
        removed = {
            i + n
            for i, ngram in enumerate(ngrams)
            if min_doc_id[ngram] < doc_id
            for n in range(length)
        }
        kept_words = tuple(
            word for i, word in enumerate(tokenize(text)) if i not in removed
        )
        results[doc_id, len(tokenize(text)), len(removed), kept_words] += 1
    return results


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(4)
    passages = [prose(rng, length) for length in (12, 25, 49, 50, 51, 120)]
    texts = [
        "\n".join(
            rng.choice([*passages, prose(rng, 9)]) for _ in range(rng.randint(1, 4))
        )
        for _ in range(30)
    ]
    repeated_passage = prose(rng, 60)
    texts += [
        *BLANK_TEXTS,
        "la " * 5000,
        "la " * 60,
        f"{repeated_passage} {repeated_passage}",
        passages[5].upper(),
    ]
    rows = list(zip(rng.sample(range(-50, 50), len(texts)), texts))
    null_id_text = prose(rng, 70)
    duplicate_id_rows = [*rows[:3], (rows[0][0], passages[4])]
    return [
        *rows,
        *duplicate_id_rows,
        (None, null_id_text),
        (99, null_id_text),
        (None, repeated_passage),
    ]


@pytest.mark.parametrize(
    "length, layout",
    [
        (50, PartitionLayout()),
        (50, PartitionLayout(block_bytes=2000, fan_out=3)),
        (7, PartitionLayout()),
    ],
)
def test_removal_matches_brute_force(spark, length, layout):
    rows = make_edge_case_corpus()
    actual = remove_duplicate_substrings(
        documents(spark, rows), length, layout=layout
    ).collect()
    assert Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(tokenize(row.kept_text)))
        for row in actual
    ) == brute_force_substrings(rows, length)
    assert all(row.kept_text == row.text for row in actual if not row.n_removed)


def test_preserves_whitespace_and_other_columns(spark):
    df = documents(spark, [(1, "a b c"), (2, "x\ty\na b  c z\n a b c")])
    df = with_conflicting_columns(df, "variant", "record", "n_words", "removed_spans")
    row = remove_duplicate_substrings(df, 3).filter("doc_id = 2").first()
    assert (row.kept_text, row.n_words, row.n_removed) == ("x\ty\nz\n ", 9, 6)
    assert [tuple(span) for span in row.removed_spans] == [(2, 5), (6, 9)]
    assert_columns_preserved(row, "variant", "record")


def test_window_length_doubles_until_no_window_repeats(spark):
    rng = random.Random(1)
    long, short = prose(rng, 45), prose(rng, 19)
    rows = [
        (1, long),
        (None, f"x {long}"),
        (3, short),
        (4, f"{short} y"),
        (5, "once"),
        (6, None),
    ]
    repeats_df = find_longest_repeats(documents(spark, rows), 10).select(
        "doc_id", "repeat_words"
    )
    assert dict(repeats_df.collect()) == {1: 40, None: 40, 3: 10, 4: 10, 5: 0, 6: 0}


def test_intermediate_tables_are_deleted_before_result_is_read(spark):
    deduplicated_df = remove_duplicate_substrings(
        documents(spark, [(n, "la " * 20) for n in range(2)]), 20
    )
    assert not list(
        Path(get_shared_folder(spark).removeprefix("file:")).glob("_draft-*")
    )
    assert sorted(row.n_removed for row in deduplicated_df.collect()) == [0, 20]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
