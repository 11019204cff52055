"""p-stable LSH tables (Datar et al., 2004) with query-directed probing (Lv et al., 2007).

The hashes are locality-sensitive for Euclidean distance. To reduce maximum inner product search to
nearest neighbour search, vectors are scaled into the unit ball and augmented with one dimension
that places them on the unit sphere, and queries are normalised.
"""

import heapq
from dataclasses import dataclass, replace

import numpy as np

from quotelake.llm.arrays import mix64

# Bucket width as a multiple of the typical distance to a true neighbour.
_BUCKET_WIDTH_FACTOR = 3.0
_MIN_BUCKET_WIDTH = 0.01
_HASH_FUNCTION_COUNTS = (2, 4, 6, 8, 10, 12, 16, 20, 24)
_MAX_PROBES = 128
# Approximate cost of probing one bucket, relative to scoring one vector.
_PROBE_COST = 32


@dataclass(frozen=True)
class HashTables:
    """LSH tables of hash functions ``floor(direction . point + shift)``, with a probe sequence."""

    directions: np.ndarray  # indexed by table, function and dimension
    shifts: np.ndarray
    factors: (
        np.ndarray
    )  # multipliers that combine a table's hash values into one bucket key
    radius: float
    perturbations: (
        np.ndarray
    )  # per probe, a mask of the bucket boundaries crossed, nearest first

    @classmethod
    def draw(
        cls,
        tables: int,
        num_functions: int,
        dimensions: int,
        width: float,
        radius: float,
        seed: int,
    ) -> "HashTables":
        rng = np.random.default_rng(seed)
        return cls(
            rng.standard_normal((tables, num_functions, dimensions + 1)) / width,
            rng.random((tables, num_functions)),
            rng.integers(1 << 64, size=(tables, num_functions), dtype=np.uint64),
            radius,
            generate_perturbation_sets(num_functions, _MAX_PROBES),
        )

    @classmethod
    def exhaustive(cls, dimensions: int) -> "HashTables":
        """Create one table with no hash functions, so a single bucket holds every vector."""
        return cls.draw(1, 0, dimensions, 1.0, 1.0, 0)

    def __len__(self) -> int:
        return len(self.directions)

    def buckets(self, table: int, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector as an ``(n, 1)`` array."""
        hash_values = np.floor(
            self._project(table, augment_vectors(vectors, self.radius))
        )
        return mix64(self._keys(table, hash_values))[:, None]

    def probes(self, table: int, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query, most likely to hold a neighbour first."""
        projections = self._project(table, augment_queries(queries))
        hash_values = np.floor(projections)
        offsets = projections - hash_values
        boundary_order = np.argsort(
            np.minimum(offsets, 1 - offsets), axis=1, kind="stable"
        )
        near_deltas = np.where(offsets < 0.5, -self.factors[table], self.factors[table])
        near_deltas = np.take_along_axis(near_deltas, boundary_order, axis=1)
        key_deltas = np.hstack([near_deltas, -near_deltas[:, ::-1]])
        return mix64(
            self._keys(table, hash_values)[:, None] + key_deltas @ self.perturbations.T
        )

    def _project(self, table: int, points: np.ndarray) -> np.ndarray:
        return (
            np.einsum("nd,fd->nf", points, self.directions[table]) + self.shifts[table]
        )

    def _keys(self, table: int, hash_values: np.ndarray) -> np.ndarray:
        return hash_values.astype(np.int64).view(np.uint64) @ self.factors[table]


def augment_vectors(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def augment_queries(queries: np.ndarray) -> np.ndarray:
    normalised = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    return np.column_stack([normalised, np.zeros(len(normalised))])


def generate_perturbation_sets(num_functions: int, max_probes: int) -> np.ndarray:
    """Generate perturbation sets by increasing expected squared distance, empty set first.

    Each set holds the bucket boundaries to cross. A query has two boundaries per hash function,
    indexed by distance from the query, so ``n`` and ``2 * num_functions - 1 - n`` lie on opposite
    sides and never appear in the same set.
    """
    rank = np.arange(1, num_functions + 1)
    near_costs = rank * (rank + 1) / (4 * (num_functions + 1) * (num_functions + 2))
    costs = np.append(near_costs, (1 - rank / (num_functions + 1) + near_costs)[::-1])
    perturbation_sets: list[tuple[int, ...]] = [()]
    heap = [(costs[0], (0,))] if num_functions else []
    while heap and len(perturbation_sets) < max_probes:
        cost, boundaries = heapq.heappop(heap)
        if not any(len(costs) - 1 - boundary in boundaries for boundary in boundaries):
            perturbation_sets.append(boundaries)
        *prefix, last = boundaries
        if last + 1 < len(costs):
            heapq.heappush(
                heap, (cost - costs[last] + costs[last + 1], (*prefix, last + 1))
            )
            heapq.heappush(heap, (cost + costs[last + 1], (*boundaries, last + 1)))
    return np.array(
        [
            [n in boundaries for n in range(len(costs))]
            for boundaries in perturbation_sets
        ],
        np.uint64,
    )


def tune_hash_tables(
    queries: np.ndarray,
    neighbours: np.ndarray,
    sample: np.ndarray,
    *,
    total: int,
    radius: float,
    tables: int,
    recall: float,
    seed: int,
) -> HashTables:
    """Return the lowest-cost hash tables that reach ``recall`` on the ground truth neighbours.

    ``queries`` and ``neighbours`` are paired row by row. A ``sample`` of the ``total`` vectors is
    used to estimate the number of candidates per query.
    """
    distances = np.linalg.norm(
        augment_queries(queries) - augment_vectors(neighbours, radius), axis=1
    )
    width = max(_BUCKET_WIDTH_FACTOR * np.quantile(distances, 0.9), _MIN_BUCKET_WIDTH)
    unique_queries, query_indices = np.unique(queries, axis=0, return_inverse=True)
    configs = []
    for num_functions in _HASH_FUNCTION_COUNTS:
        hash_tables = HashTables.draw(
            tables, num_functions, queries.shape[1], width, radius, seed
        )
        probes = [hash_tables.probes(table, unique_queries) for table in range(tables)]
        hits = sum(
            p[query_indices] == hash_tables.buckets(table, neighbours)
            for table, p in enumerate(probes)
        )
        cumulative_recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if cumulative_recall[-1] >= recall:
            num_probes = int(np.argmax(cumulative_recall >= recall)) + 1
            sample_keys = np.sort(hash_tables.buckets(0, sample), axis=None)
            probed_keys = probes[0][:, :num_probes]
            candidate_counts = np.searchsorted(
                sample_keys, probed_keys, "right"
            ) - np.searchsorted(sample_keys, probed_keys)
            cost = num_probes * _PROBE_COST + candidate_counts.sum(
                axis=1
            ).mean() * total / len(sample)
            configs.append(
                (
                    cost,
                    replace(
                        hash_tables,
                        perturbations=hash_tables.perturbations[:num_probes],
                    ),
                )
            )
    fallback = (np.inf, HashTables.exhaustive(queries.shape[1]))
    return min(configs, key=lambda config: config[0], default=fallback)[1]
