import math
from itertools import accumulate

import numpy as np

from quotelake.llm.multiprobe import HashTables, generate_perturbation_sets
from quotelake.llm.neighbours import find_nearest_neighbours
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scores = {
            vec_id: list(accumulate(a * b for a, b in zip(vectors[query_id], vector)))[
                -1
            ]
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_k_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    return neighbours


def test_recall_with_unequal_norms_duplicates_and_split_cells(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(30, 16))[rng.integers(30, size=1500)]
    points = (points + 0.4 * rng.normal(size=(1500, 16))) * rng.uniform(
        0.5, 2, (1500, 1)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = spark.createDataFrame(list(vectors.items()), VECTORS_SCHEMA)
    options = {"sample_queries": 60, "tile_bytes": 50_000}
    actual = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 10, **options
    ).collect()
    expected = brute_force_neighbours(vectors, list(range(0, 1500, 10)), 10)
    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    true_positives = {(q, n, score) for q, _, n, score in actual} & {
        (q, n, s) for q, _, n, s in expected
    }
    assert len(true_positives) >= 0.9 * len(expected)
    assert sorted(actual) == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def test_returns_all_candidates_when_fewer_than_k_and_ignores_invalid_rows(spark):
    vectors = {
        0: [1.0, 0.0],
        1: [2.0, 5.0],
        2: [2.0, -5.0],
        3: [-9.0, 0.0],
        4: [1.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *vectors.items(),
        *enumerate(invalid_vectors, 5),
        (None, [7.0, 7.0]),
        (1, vectors[1]),
    ]
    rows = with_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "id", "vector", "score", "norm"
    )
    actual = find_nearest_neighbours(rows, rows).collect()
    assert sorted(map(tuple, actual)) == brute_force_neighbours(
        vectors, list(vectors), 20
    )


def test_empty_input_returns_no_rows(spark):
    empty_df, single_row_df = (
        spark.createDataFrame(rows, VECTORS_SCHEMA) for rows in ([], [(0, [1.0])])
    )
    assert find_nearest_neighbours(empty_df, single_row_df).collect() == []
    assert find_nearest_neighbours(single_row_df, empty_df).collect() == []


def test_probes_start_at_query_bucket_and_never_cross_both_slot_boundaries():
    perturbations = [
        np.flatnonzero(probe).tolist() for probe in generate_perturbation_sets(2, 100)
    ]
    assert perturbations[:5] == [[], [0], [1], [0, 1], [2]]
    assert len(perturbations) == 3**2


def test_earlier_probes_find_more_neighbours():
    rng = np.random.default_rng(1)
    queries = rng.normal(size=(3000, 16))
    neighbours = queries + 0.5 * rng.normal(size=queries.shape)
    neighbours /= np.linalg.norm(neighbours, axis=1, keepdims=True)
    tables = HashTables.draw(1, 8, 16, width=1.5, radius=1.0, seed=0)
    hits = (tables.probes(0, queries) == tables.buckets(0, neighbours)).sum(axis=0)
    assert hits[0] > hits[1:8].mean() > hits[8:32].mean() > hits[32:].mean() > 0
