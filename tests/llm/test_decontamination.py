import random
import re
from collections import Counter

import pytest

from quotelake.llm.decontamination import OverlapCriteria, find_contamination
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_columns_preserved,
    documents,
    capture_plan,
    prose,
    random_words,
    with_conflicting_columns,
)


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_overlap(text: str | None, items: list[tuple]) -> tuple:
    """Find overlaps by checking a sliding window at every alignment of each item with the text."""
    doc_tokens = tokens(text)
    item_ids = set()
    matched_positions = set()
    for item_id, item_tokens in (
        (n, tokens(item_text)) for n, item_text in items if n is not None
    ):
        for offset in (
            range(-len(item_tokens), len(doc_tokens)) if len(item_tokens) >= 8 else ()
        ):
            positions = range(
                max(offset, 0), min(offset + len(item_tokens), len(doc_tokens))
            )
            matches = [
                pos for pos in positions if doc_tokens[pos] == item_tokens[pos - offset]
            ]
            for start in matches:
                window_matches = [pos for pos in matches if start <= pos < start + 13]
                if len(window_matches) >= min(11, len(item_tokens)):
                    item_ids.add(item_id)
                    matched_positions.update(window_matches)
    return bool(item_ids), tuple(sorted(item_ids)), tuple(sorted(matched_positions))


@pytest.fixture(scope="module")
def planted() -> tuple[list, list]:
    rng = random.Random(1)
    items = [random_words(rng, length) for length in (5, 8, 10, 13, 14, 30, 45)]
    texts = [*BLANK_TEXTS, prose(rng, 3000), ", ".join(items[5]).upper(), "ha " * 40]
    for _ in range(80):
        leaked_words = rng.choice(items)[rng.choice([0, 0, 2]) :]
        substitution_rate = rng.choice([0, 0.1, 0.3])
        leaked_words = [
            "other" if rng.random() < substitution_rate else word
            for word in leaked_words
        ]
        prefix, suffix = (random_words(rng, rng.choice([0, 20])) for _ in range(2))
        texts.append(" ".join(prefix + leaked_words + suffix))
    items = list(enumerate(map(" ".join, items)))
    items += [(7, "ha " * 20), (8, None), (9, ""), (None, texts[3])]
    rows = list(enumerate(texts))
    return [*rows, rows[4], (None, texts[4]), (4, "clean")], [
        *items,
        items[5],
        (10, items[5][1]),
    ]


@pytest.mark.parametrize("index_bytes", [1 << 20, 700])
def test_overlaps_match_brute_force(spark, planted, index_bytes):
    rows, items = planted
    docs_df = with_conflicting_columns(
        documents(spark, rows), "item_ids", "variant", "id"
    )
    actual = find_contamination(
        docs_df, documents(spark, items), index_bytes=index_bytes
    ).collect()
    assert Counter(
        (row.doc_id, row.contaminated, tuple(row.item_ids), tuple(row.matched_tokens))
        for row in actual
    ) == Counter((doc_id, *brute_force_overlap(text, items)) for doc_id, text in rows)
    assert 20 < sum(row.contaminated for row in actual) < 70
    assert_columns_preserved(actual[0], "variant", "id")


def test_single_partition_benchmark_index_avoids_shuffle(spark, planted, capsys):
    docs_df, items_df = (documents(spark, rows) for rows in planted)
    assert "Exchange" not in capture_plan(find_contamination(docs_df, items_df), capsys)


def test_detects_contamination_in_text_with_invalid_utf8(spark, planted):
    # Synthetic text that ends with a truncated UTF-8 sequence.
    item_id, item_text = planted[1][6]
    docs_df = documents(spark, [(1, item_text)]).selectExpr(
        "doc_id", "text || string(X'20E2') AS text"
    )
    result_df = find_contamination(docs_df, documents(spark, planted[1])).select(
        "item_ids"
    )
    assert result_df.first().item_ids == [item_id]


def test_handles_empty_inputs(spark, planted):
    (docs_df, items_df), empty_df = (
        documents(spark, rows) for rows in planted
    ), documents(spark, [])
    assert not any(
        row.contaminated for row in find_contamination(docs_df, empty_df).collect()
    )
    assert find_contamination(empty_df, items_df).collect() == []


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapCriteria(substitutions=3)
