"""Approximate nearest neighbour search using locality-sensitive hashing (LSH) with collision counting.

See Huang et al., "Query-aware locality-sensitive hashing for approximate nearest neighbor search" (2015). Each hash
table is a sorted random projection of a shard's vectors. A vector collides with a query in a table if it falls
within a window around the query's projection. Virtual rehashing widens all windows incrementally without rebuilding
the index, and a vector is verified (scored exactly) once it has collided in enough tables. The search stops when the
top ``k`` verified vectors are within the search radius corresponding to the current window width.

Maximum inner product search is reduced to a distance search by scaling the shard into the unit ball and adding one
coordinate that maps each vector onto the unit sphere (Neyshabur and Srebro, 2015).
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, erf, sqrt
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from ordermill.llm.vector_search import (
    Tiling,
    top_k_indices,
    is_finite,
    search_in_tiles,
)

# Window half-width per unit of radius, and the factor by which each rehashing step grows the radius.
WINDOW_WIDTH = 1.4
RADIUS_GROWTH_FACTOR = 1.25
INITIAL_RADIUS_RATIO = 0.55
# Lower bound on the initial radius, so identical vectors collide despite rounding errors.
MIN_RADIUS = 1e-6
DIAMETER = 2.0
# Sized so that a batch of collision counts stays in the CPU cache while iterating over the tables.
COUNTS_PER_BATCH = 2**17


def approximate_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    tables: int = 128,
    miss_rate: float = 0.1,
    seed: int = 0,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return each query's approximate top ``k`` candidates by inner product as ``query_id, rank, vec_id, score``.

    Both DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. All candidates are indexed, and
    self-matches by id are excluded. Scores are exact, in double precision, and ties are broken by the smaller id.
    The probability of missing a neighbour at the ``k``-th distance is at most about ``miss_rate``, and lower for
    closer ones. If there are ``k`` or fewer candidates, all are returned.

    Rows with a null id, a null or zero vector, or a null or non-finite component are dropped. Rows are deduplicated
    by id, keeping the vector that sorts first. Shorter vectors are zero-padded.
    """

    def filter_valid(vectors: DataFrame) -> DataFrame:
        is_nonzero = exists("embedding", lambda x: x != 0)
        return vectors.select("vec_id", "embedding").filter(
            is_finite("embedding") & is_nonzero
        )

    search_fn = partial(
        _search_shard,
        k=k,
        tables=tables,
        threshold=collision_threshold(tables, miss_rate),
        seed=seed,
    )
    return search_in_tiles(
        filter_valid(queries), filter_valid(candidates), search_fn, k, "double", tiling
    )


def collision_threshold(tables: int, miss_rate: float) -> int:
    """Return the collision count that a vector at the search radius fails to reach with probability ``miss_rate``."""
    collision_prob = erf(WINDOW_WIDTH / sqrt(2))
    distribution = NormalDist(
        tables * collision_prob, sqrt(tables * collision_prob * (1 - collision_prob))
    )
    return min(tables, max(1, ceil(distribution.inv_cdf(miss_rate))))


class VerifiedCandidates(NamedTuple):
    """A query's top-scoring verified vectors and the total number of candidates verified."""

    rows: np.ndarray
    scores: np.ndarray
    candidates: int


class CollisionIndex:
    """LSH index for one shard: sorted projection tables and each vector's rank in every table."""

    def __init__(self, vectors: np.ndarray, tables: int, seed: int):
        self.vectors = vectors
        norms = np.linalg.norm(vectors, axis=1)
        self.scale = norms.max()
        augmented = np.column_stack(
            (vectors / self.scale, np.sqrt(1 - (norms / self.scale) ** 2))
        )
        self.directions = _random_directions(tables, augmented.shape[1], seed)
        projections = self.directions @ augmented.T
        self.rows = np.argsort(projections, axis=1)
        self.positions = np.take_along_axis(projections, self.rows, axis=1)
        self.ranks = np.argsort(self.rows, axis=1).astype(
            np.min_scalar_type(len(vectors))
        )

    def search(
        self, queries: np.ndarray, k: int, threshold: int
    ) -> list[VerifiedCandidates]:
        """Return the top ``k`` verified vectors per query, widening the windows of all active queries each round."""
        norms = np.linalg.norm(queries, axis=1)
        centres = self.directions[:, :-1] @ (queries.T / norms)

        def kth_distance(query_idx: int, scores: np.ndarray) -> float:
            if len(scores) < k:
                return np.inf
            return sqrt(
                max(
                    0.0,
                    2
                    - 2
                    * np.partition(scores, -k)[-k]
                    / (norms[query_idx] * self.scale),
                )
            )

        # The vectors adjacent to a query in the tables give an upper bound on its final radius.
        adjacent = np.take_along_axis(
            self.rows,
            np.minimum(self._ranks_of(centres), len(self.vectors) - 1),
            axis=1,
        )
        bounds = [
            kth_distance(i, self._scores(np.unique(rows), queries[i]))
            for i, rows in enumerate(adjacent.T)
        ]
        radii = np.maximum(
            MIN_RADIUS, INITIAL_RADIUS_RATIO * np.minimum(DIAMETER, bounds)
        )

        results, active = {}, list(range(len(queries)))
        while active:
            low, high = (
                self._ranks_of(centres[:, active] + sign * WINDOW_WIDTH * radii[active])
                for sign in (-1, 1)
            )
            for i, collisions in zip(active, self._collisions(low, high)):
                candidates = np.flatnonzero(
                    (collisions >= threshold) | (radii[i] >= DIAMETER)
                )
                scores = self._scores(candidates, queries[i])
                distance = kth_distance(i, scores)
                if distance <= radii[i] or len(candidates) == len(self.vectors):
                    top_k = top_k_indices(scores, k)
                    results[i] = VerifiedCandidates(
                        candidates[top_k], scores[top_k], len(candidates)
                    )
                radii[i] = min(RADIUS_GROWTH_FACTOR * radii[i], distance)
            active = [i for i in active if i not in results]
        return [results[i] for i in range(len(queries))]

    def _ranks_of(self, values: np.ndarray) -> np.ndarray:
        """Return the insertion indices of ``values`` in the sorted tables, given one row of values per table."""
        return np.array(
            [table.searchsorted(row) for table, row in zip(self.positions, values)],
            self.ranks.dtype,
        )

    def _collisions(self, low: np.ndarray, high: np.ndarray) -> Iterator[np.ndarray]:
        """For each query (column), yield the number of tables in which each vector's rank is in ``[low, high)``."""
        batch_size = max(1, COUNTS_PER_BATCH // len(self.vectors))
        for offset in range(0, low.shape[1], batch_size):
            starts, ends = (
                bound[:, offset : offset + batch_size, None] for bound in (low, high)
            )
            counts = np.zeros(
                (starts.shape[1], len(self.vectors)), np.min_scalar_type(len(low))
            )
            # Ranks are unsigned, so those below the window wrap around on subtraction and fail the comparison.
            for ranks, start, width in zip(self.ranks, starts, ends - starts):
                counts += (ranks - start < width).view(np.uint8)
            yield from counts

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, a row-wise sum gives identical vectors identical scores regardless of position.
        return (self.vectors.take(rows, axis=0) * query).sum(axis=1)


def _random_directions(count: int, dimensions: int, seed: int) -> np.ndarray:
    """Sample directions with unit-variance components, orthogonal within groups to reduce collision count variance."""
    rng = np.random.default_rng(seed)
    group_size = min(count, dimensions)
    bases = [
        np.linalg.qr(rng.standard_normal((dimensions, group_size)))[0].T
        for _ in range(-(-count // group_size))
    ]
    return sqrt(dimensions) * np.concatenate(bases)[:count]


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    mask = np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix = np.zeros(mask.shape)
    matrix[mask] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, tables: int, threshold: int, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    dimensions = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py()
        for table in (block, shard)
    )
    index = CollisionIndex(_to_matrix(shard["embedding"], dimensions), tables, seed)
    candidate_ids = shard["vec_id"].to_numpy()
    results = index.search(_to_matrix(block["embedding"], dimensions), k + 1, threshold)
    for query_id, (rows, scores, _) in zip(block["vec_id"].to_numpy(), results):
        is_not_self = candidate_ids[rows] != query_id
        yield rows[is_not_self], scores[is_not_self]
