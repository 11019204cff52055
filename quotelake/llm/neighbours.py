"""Approximate nearest neighbour search by inner product, using multiprobe p-stable LSH.

Buckets are grouped into cells. Vectors are shuffled to the cells of their buckets, and queries to
the cells of the buckets they probe. A cell with too many of either is split into tiles. Each tile
scores a query's candidates exactly and returns the top k, which are then merged across all tables.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from quotelake.llm.arrays import lengths_to_segment_ids, concat_ranges, find_run_starts
from quotelake.llm.frames import (
    hash_sample,
    checkpoint_and_cleanup,
    get_shuffle_partitions,
    broadcast_if_small,
)
from quotelake.llm.multiprobe import HashTables, tune_hash_tables

_ROUTED_SCHEMA = (
    "cell long, is_query boolean, id long, vector array<double>, buckets array<long>"
)
_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_SCORES_PER_BATCH = 1 << 19
_ROWS_PER_BATCH = 2048


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    recall: float = 0.96,
    tables: int = 12,
    sample_queries: int = 200,
    sample_vectors: int = 2000,
    tile_bytes: int = 16 << 20,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product, with ties broken by the smaller id. A vector
    with the same id as the query is excluded. A query with fewer than ``k`` candidates in its
    buckets falls back to exhaustive search, which returns all eligible vectors if at most ``k``
    exist.

    Every vector is indexed. The bucket width and the numbers of hash functions and probes are
    tuned to reach ``recall`` on a sample of ``sample_queries`` queries and ``sample_vectors``
    vectors. Computing the ground truth for the sampled queries takes one exhaustive pass.

    Rows are dropped if the id is null, or if the vector is null, is zero, contains a null or
    non-finite value, or does not have the most common length. Rows are deduplicated by id, keeping
    the greatest vector. Other columns are ignored, and the result is empty if either input is.
    """
    if k < 1:
        raise ValueError("k must be positive")
    items, valid_queries = (
        checkpoint_and_cleanup(_get_valid_vectors(df, vec_id, embedding))
        for df in (vectors, queries)
    )
    length_stats = items.groupBy(size("vector").alias("length")).agg(
        count("*").alias("total"), F.max("norm")
    )
    dimensions, total, radius = length_stats.orderBy(
        desc("total"), "length"
    ).first() or (1, 0, 1.0)
    items, valid_queries = (
        df.filter(size("vector") == dimensions).drop("norm")
        for df in (items, valid_queries)
    )
    # Only the first k identical vectors can be returned; keep one extra in case one is the query.
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    items = checkpoint_and_cleanup(
        items.withColumn("turn", row_number).filter(col("turn") <= k + 1).drop("turn")
    )
    tile_rows = max(1, tile_bytes // (8 * dimensions))
    search = partial(
        _search_buckets,
        items,
        k=k,
        cells=math.ceil(total / tile_rows),
        tile_rows=tile_rows,
    )
    exhaustive = HashTables.exhaustive(dimensions)

    tuning_queries = checkpoint_and_cleanup(
        hash_sample(valid_queries, "id", sample_queries)
    )
    ground_truth = broadcast(
        search(tuning_queries, exhaustive).select("query_id", col("vec_id").alias("id"))
    )
    pairs = items.join(ground_truth, "id").join(
        broadcast(tuning_queries.toDF("query_id", "query")), "query_id"
    )
    pairs = pairs.toArrow()
    hashing = exhaustive
    if len(pairs):
        sample = _to_matrix(
            hash_sample(items, "id", sample_vectors).toArrow()["vector"]
        )
        tuning_kwargs = {
            "total": total,
            "radius": radius,
            "tables": tables,
            "recall": recall,
            "seed": seed,
        }
        hashing = tune_hash_tables(
            _to_matrix(pairs["query"]),
            _to_matrix(pairs["vector"]),
            sample,
            **tuning_kwargs,
        )

    results = checkpoint_and_cleanup(search(valid_queries, hashing))
    complete_query_ids = results.filter(col("rank") == k).select(
        col("query_id").alias("id")
    )
    incomplete_queries = checkpoint_and_cleanup(
        valid_queries.join(complete_query_ids, "id", "left_anti")
    )
    if not incomplete_queries.count():
        return results
    complete_results = results.join(
        incomplete_queries.select(col("id").alias("query_id")), "query_id", "left_anti"
    )
    return complete_results.union(search(incomplete_queries, exhaustive))


def _get_valid_vectors(df: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    vector = col(embedding).cast("array<double>")
    df = df.select(col(vec_id).cast("long").alias("id"), vector.alias("vector"))
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    # Spark sorts NaN above infinity, and a null value makes the norm null.
    df = df.withColumn("norm", norm).filter(col("norm").between(5e-324, 1e308))
    deduplicated = (
        df.dropna().groupBy("id").agg(F.max(struct("vector", "norm")).alias("row"))
    )
    return deduplicated.select("id", "row.*")


def _search_buckets(
    items: DataFrame,
    queries: DataFrame,
    hashing: HashTables,
    *,
    k: int,
    cells: int,
    tile_rows: int,
) -> DataFrame:
    """Join items and queries on bucket key and return the top ``k`` items per query.

    The buckets of each hash table are partitioned into ``cells`` groups.
    """
    routed = items.mapInArrow(
        partial(_route_to_cells, hashing, cells, False), _ROUTED_SCHEMA
    ).union(
        queries.mapInArrow(
            partial(_route_to_cells, hashing, cells, True), _ROUTED_SCHEMA
        )
    )
    is_query = col("is_query")
    part_counts = routed.groupBy("cell").agg(
        ceil(count_if(~is_query) / tile_rows).alias("item_parts"),
        ceil(count_if(is_query) / math.ceil(tile_rows / 4)).alias("query_parts"),
    )
    part_counts = broadcast_if_small(
        part_counts.filter(least("item_parts", "query_parts") > 0)
    )

    def when_query(column: str, otherwise: str):
        return when(is_query, col(column)).otherwise(col(otherwise))

    other_side_parts = sequence(
        lit(0), when_query("item_parts", otherwise="query_parts") - 1
    )
    tile_keys = ("cell", "item_part", "query_part")
    candidates = (
        routed.join(part_counts, "cell")
        .withColumn(
            "own", pmod(xxhash64("id"), when_query("query_parts", "item_parts"))
        )
        .withColumn("other", explode(other_side_parts))
        .withColumn("item_part", when_query("other", otherwise="own"))
        .withColumn("query_part", when_query("own", otherwise="other"))
        .repartition(get_shuffle_partitions(items.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(lambda tile: _search_tile(tile, k), _RESULT_SCHEMA)
    )
    # A vector found in several hash tables has the same score in each, and so the same dense rank.
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k).distinct()


def _route_to_cells(
    hashing: HashTables, cells: int, is_query: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each row once per cell it hashes to, along with its bucket keys in that cell."""
    get_bucket_keys = hashing.probes if is_query else hashing.buckets
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            chunk = batch.slice(start, _ROWS_PER_BATCH)
            vectors = _to_matrix(chunk["vector"])
            for table in range(len(hashing)):
                keys = np.sort(get_bucket_keys(table, vectors), axis=1)
                cell_ids = table * cells + ((keys.ravel() >> 32) * cells >> 32).view(
                    np.int64
                )
                row_indices = np.repeat(np.arange(len(chunk)), keys.shape[1])
                run_starts = find_run_starts(row_indices, cell_ids)
                offsets = np.append(run_starts, keys.size).astype(np.int32)
                yield pa.record_batch(
                    {
                        "cell": cell_ids[run_starts],
                        "is_query": np.full(len(run_starts), is_query),
                        "id": chunk["id"].take(row_indices[run_starts]),
                        "vector": chunk["vector"].take(row_indices[run_starts]),
                        "buckets": pa.ListArray.from_arrays(
                            offsets, keys.ravel().view(np.int64)
                        ),
                    }
                )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.combine_chunks()
    ids = tile["id"].to_numpy()
    vectors = _to_matrix(tile["vector"])
    buckets = tile["buckets"].chunk(0)
    keys = buckets.flatten().to_numpy()
    row_indices = lengths_to_segment_ids(buckets.value_lengths().to_numpy())
    is_query = tile["is_query"].to_numpy()[row_indices]
    order = np.lexsort((is_query, keys))
    bucket_starts = find_run_starts(keys[order])
    top_k = _TopKCandidates(ids, vectors, k)
    for bucket in np.split(order, bucket_starts[1:]):
        items = row_indices[bucket[~is_query[bucket]]]
        queries = row_indices[bucket[is_query[bucket]]]
        if len(items):
            batch_size = max(1, _SCORES_PER_BATCH // (len(items) + k))
            for start in range(0, len(queries), batch_size):
                top_k.offer(queries[start : start + batch_size], items)
    queries, items, scores = top_k.rerank()
    return pa.table({"query_id": ids[queries], "vec_id": ids[items], "score": scores})


class _TopKCandidates:
    """Track the candidates that may be in each query's top ``k``.

    Floating-point rounding in matrix products varies between calls, so they are only used to
    prefilter candidates, with a tolerance. Final scores are summed in dimension order.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self._ids = ids
        self._vectors = vectors
        self._k = k
        norms = np.sqrt(np.einsum("nd,nd->n", vectors, vectors))
        self._margins = 1e-12 * norms * norms.max()
        self._best = np.full((len(ids), k), -np.inf)
        self._kept = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._waiting = 0

    def offer(self, queries: np.ndarray, items: np.ndarray) -> None:
        scores = self._vectors[queries] @ self._vectors[items].T
        is_not_self = self._ids[queries, None] != self._ids[items]
        merged_scores = np.hstack(
            [np.where(is_not_self, scores, -np.inf), self._best[queries]]
        )
        self._best[queries] = np.partition(merged_scores, len(items), axis=1)[
            :, len(items) :
        ]
        query_indices, item_indices = np.nonzero(
            is_not_self & (scores >= self._floors(queries)[:, None])
        )
        self._kept.append(
            (
                queries[query_indices],
                items[item_indices],
                scores[query_indices, item_indices],
            )
        )
        self._waiting += len(query_indices)
        if self._waiting > _SCORES_PER_BATCH:
            self._kept, self._waiting = [self.rerank()], 0

    def rerank(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, item indices and exact scores for each query's current top k."""
        queries, items, scores = map(np.concatenate, zip(*self._kept))
        meets_threshold = scores >= self._floors(queries)
        queries = queries[meets_threshold]
        items = items[meets_threshold]
        scores = np.empty(len(queries))
        for start in range(0, len(queries), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            products = self._vectors[queries[batch]] * self._vectors[items[batch]]
            scores[batch] = products.cumsum(axis=1)[:, -1]
        order = np.lexsort((self._ids[items], -scores, queries))
        order = order[concat_ranges(0, np.bincount(queries)) < self._k]
        return queries[order], items[order], scores[order]

    def _floors(self, queries: np.ndarray) -> np.ndarray:
        return self._best[queries, 0] - self._margins[queries]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(vectors)
    return np.asarray(values).reshape(len(vectors), -1)
