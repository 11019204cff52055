import random
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from quotelake.llm.components import connected_components
from quotelake.llm.divide_skip import InvertedIndex
from quotelake.llm.jaccard import drop_near_duplicates, jaccard_join
from quotelake.llm.tally import PartitionLayout
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    random_words,
    with_conflicting_columns,
    tokenize,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None) -> set:
    words = tokenize((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, bool(words)))
    }


def brute_force_jaccard(rows: list[tuple], percent: int) -> Counter:
    shingle_sets = [shingles(text) for _, text in rows]
    adjacency = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a and 100 * len(a & b) >= percent * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    results = Counter()
    for i, (doc_id, _) in enumerate(rows):
        component = {i}
        while frontier := set().union(*(adjacency[j] for j in component)) - component:
            component |= frontier
        member_ids = [rows[j][0] for j in component if rows[j][0] is not None]
        results[
            doc_id,
            len(shingle_sets[i]),
            min(member_ids, default=None),
            len(adjacency[i]),
        ] += 1
    return results


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(5)
    texts = [
        *BLANK_TEXTS,
        *BLANK_TEXTS,
        "One two",
        "one  TWO",
        "one two three",
        "É",
        "é",
    ]
    texts += ["la " * 5000, "la " * 5, "la " * 4]
    base_words = random_words(rng, 80)
    for _ in range(150):
        edited_words = list(base_words)
        for pos in rng.sample(range(80), rng.randint(0, 3)):
            edited_words[pos] = rng.choice(["x", "y", prose(rng, 1)])
        texts.append(" ".join(edited_words))
    # A chain in which only adjacent texts match, and threshold boundary cases: 30 and 29 of 40 shingles.
    chain_words = random_words(rng, 200)
    boundary_words = random_words(rng, 44)
    texts += [" ".join(chain_words[pos : pos + 60]) for pos in range(0, 140, 7)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:34]),
        " ".join(boundary_words[11:]),
    ]
    passage = prose(rng, 40)
    texts += [f"{passage} {prose(rng, n)}" for n in (1, 1, 1, 3, 8, 10, 10, 30)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    null_id_text = prose(rng, 20)
    return [
        *rows,
        *rows[5:20],
        (None, passage),
        (None, null_id_text),
        (None, null_id_text),
        (rows[30][0], "z"),
    ]


@pytest.mark.parametrize(
    "percent, options",
    [
        (75, {}),
        (75, {"tile_shingles": 8000, "layout": PartitionLayout(5000, fan_out=8)}),
        (90, {}),
    ],
)
def test_jaccard_join_matches_brute_force(spark, percent, options):
    rows = make_edge_case_corpus()
    docs_df = with_conflicting_columns(
        documents(spark, rows), "variant", "n_shingles", "row"
    )
    actual = jaccard_join(docs_df, percent / 100, **options).collect()
    assert Counter(map(tuple, actual)) == brute_force_jaccard(rows, percent)


@pytest.mark.parametrize("seed", range(4))
def test_divide_skip_returns_exactly_the_sets_meeting_threshold(seed):
    rng = random.Random(seed)
    token_sets = [
        {n // 20 * (seed % 2) + int(rng.paretovariate(0.4)) % 400 for _ in range(25)}
        for n in range(400)
    ]
    index = InvertedIndex([np.array(sorted(tokens)) for tokens in token_sets])
    for query in range(0, 400, 7):
        threshold, candidate_mask = rng.randint(1, 9), rng.getrandbits(400) & ~(
            1 << query
        )
        overlaps = {
            n: len(tokens & token_sets[query])
            for n, tokens in enumerate(token_sets)
            if candidate_mask >> n & 1
        }
        expected = {
            n: overlap for n, overlap in overlaps.items() if overlap >= threshold
        }
        assert dict(zip(*index.search(query, threshold, candidate_mask))) == expected


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rng = random.Random(2)
    text, other_text = prose(rng, 60), prose(rng, 60)
    rows = [
        (None, text),
        (9, text),
        (3, text + " more"),
        (3, text + " more"),
        (9, other_text),
    ]
    rows += [(4, None), (5, None), (6, ""), (6, "")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "variant", "first", "stays", "component_id"
    )
    deduplicated = drop_near_duplicates(docs_df)
    assert deduplicated.columns == docs_df.columns
    deduplicated = deduplicated.collect()
    assert sorted(row[:2] for row in deduplicated) == [
        rows[2],
        (4, None),
        (5, None),
        (6, ""),
        (9, other_text),
    ]
    assert_columns_preserved(
        deduplicated[0], "variant", "first", "stays", "component_id"
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_components_follow_long_chains_and_ignore_self_loops_and_nulls(spark):
    chain = random.Random(3).sample(range(30_000), 30_000)
    edges = [*pairwise(chain), (-2, -1), (-1, -2), (-3, -3), (None, 5), (-4, None)]
    roots_df = connected_components(
        spark.createDataFrame(edges, "root long, node long")
    )
    assert dict(roots_df.collect()) == dict.fromkeys(range(1, 30_000), 0) | {-1: -2}
