"""Exact maximum inner product search with pivot-based pruning (Micó et al. 1994).

Each row's distances to a few pivots are precomputed. By the triangle inequality, the difference between a
query's and a row's distances to any pivot is a lower bound on the distance between them. Since
2 <q, x> = |q|^2 + |x|^2 - |q - x|^2, the largest such difference gives an upper bound on the score. Each query
scores rows in descending order of this bound and stops once no remaining row can reach its k-th best score.

Pruning depends on the data: it skips most rows for clustered or low-dimensional vectors, and almost none
for vectors spread uniformly over many dimensions. The result is exact either way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from hearsay.llm.arrays import list_array
from hearsay.llm.corpus import materialise
from hearsay.llm.vectors import (
    SearchGrid,
    TopKAccumulator,
    prepare_queries,
    merge_top_k,
    to_padded_matrix,
    squared_norms,
    filter_valid_vectors,
)

# Relative tolerance used to loosen the bounds. It exceeds the worst-case float32 rounding error.
_ROUNDING_TOLERANCE = 2.0**-21
_MAX_BOUNDS_PER_CHUNK = 1 << 17
_MAX_COMPONENTS_PER_CHUNK = 1 << 20
_INITIAL_STRIDE = 16


@dataclass(frozen=True)
class Points:
    """A batch of vectors held as NumPy arrays within a task. `distances` has one row per pivot."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, grid: SearchGrid) -> Points:
        vectors = grid.matrix(batch)
        distances = batch["distances"].flatten().to_numpy().reshape(len(batch), -1)
        return cls(
            batch["vec_id"].to_numpy(),
            vectors,
            squared_norms(vectors),
            distances.T.copy(),
        )


def select_farthest_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select up to `num_pivots` pivots by farthest-first traversal, starting from the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_sq_distances = squared_norms(sample)
    while len(pivots) < num_pivots and min_sq_distances.any():
        pivots.append(sample[min_sq_distances.argmax()])
        min_sq_distances = np.minimum(
            min_sq_distances, squared_norms(sample - pivots[-1])
        )
    return np.array(pivots)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the distance from each pivot to each vector. Pivots are zero-padded if the vectors are wider."""
    pivots = np.pad(pivots, ((0, 0), (0, vectors.shape[1] - pivots.shape[1])))
    return np.sqrt([squared_norms(vectors - pivot) for pivot in pivots]).astype(
        np.float32
    )


def score_upper_bounds(
    queries: Points, query_indices: np.ndarray, rows: Points
) -> np.ndarray:
    """Return an upper bound on the inner product of each query in `query_indices` with each row."""
    max_diff, diff = np.zeros((2, len(query_indices), len(rows.ids)), np.float32)
    for query_distances, row_distances in zip(
        queries.distances[:, query_indices, None], rows.distances
    ):
        np.subtract(query_distances, row_distances, out=diff)
        np.maximum(max_diff, np.abs(diff, out=diff), out=max_diff)
    tolerance = _ROUNDING_TOLERANCE * (
        max_diff + queries.distances[:, query_indices, None].max(axis=0)
    )
    min_distance = np.maximum(max_diff - tolerance, 0, dtype=np.float64)
    return (
        (queries.squares[query_indices, None] + rows.squares)
        * (1 + _ROUNDING_TOLERANCE)
        - min_distance**2
    ) / 2


def search_with_pruning(
    queries: Points, rows: Points, top_k: TopKAccumulator, skip_own_id: bool
) -> int:
    """Update `top_k` with the rows that each query's bounds can't prune. Return the number of scores computed."""
    num_scored, num_rows = 0, len(rows.ids)
    chunk_size = max(_MAX_BOUNDS_PER_CHUNK // num_rows, 1)
    for chunk_start in range(0, len(queries.ids), chunk_size):
        query_indices = np.arange(
            chunk_start, min(chunk_start + chunk_size, len(queries.ids))
        )
        bounds = score_upper_bounds(queries, query_indices, rows)
        order = np.argsort(-bounds, axis=1)
        active, offset = np.arange(len(query_indices)), 0
        while offset < num_rows:
            active = active[
                bounds[active, order[active, offset]]
                >= top_k.bars[query_indices[active]]
            ]
            if not len(active):
                break
            max_stride = _MAX_COMPONENTS_PER_CHUNK // (
                len(active) * rows.vectors.shape[1]
            )
            stride = max(min(offset + _INITIAL_STRIDE, max_stride), 1)
            active_queries = query_indices[active]
            candidates = order[active, offset : offset + stride]
            scores = (
                rows.vectors.take(candidates, axis=0)
                @ queries.vectors[active_queries, :, None]
            )
            ids = rows.ids[candidates]
            is_eligible = (ids != queries.ids[active_queries, None]) | (not skip_own_id)
            top_k.offer(
                active_queries, scores[:, :, 0].astype(np.int64), ids, is_eligible
            )
            num_scored = num_scored + candidates.size
            offset = offset + stride
    return num_scored


def _to_matrix(vectors: pa.ListArray, min_width: int) -> np.ndarray:
    return to_padded_matrix(
        vectors, vectors.value_lengths().to_numpy().max(initial=min_width), np.float64
    )


def _with_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    @arrow_udf("array<float>")
    def compute_distances(vector_batch: pa.Array) -> pa.Array:
        distances = pivot_distances(_to_matrix(vector_batch, pivots.shape[1]), pivots)
        return list_array(
            np.arange(len(vector_batch) + 1) * len(pivots), distances.T.ravel()
        )

    return vectors.withColumn("distances", compute_distances("vector"))


@dataclass(frozen=True)
class PivotTable:
    """A reusable search index of all valid vectors and their `distances` to the pivots."""

    pivots: np.ndarray
    rows: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, pivots: int = 32, sample_rows: int = 2048
    ) -> PivotTable:
        """Index all valid rows. Pivots are chosen from at most `sample_rows` rows and only affect performance."""
        valid_vectors = filter_valid_vectors(vectors)
        sample = (
            valid_vectors.orderBy(xxhash64("vec_id", "vector"))
            .limit(sample_rows)
            .toArrow()
        )
        pivot_vectors = select_farthest_pivots(
            _to_matrix(sample["vector"].combine_chunks(), 1), pivots
        )
        return cls(
            pivot_vectors, materialise(_with_distances(valid_vectors, pivot_vectors))
        )

    def search(self, queries: DataFrame, k: int, skip_own_id: bool = True) -> DataFrame:
        """Return up to `k` highest inner products per query as `query_id`, `rank`, `vec_id` and `score`.

        Ties are broken by ascending `vec_id`. Duplicate rows each take a rank, duplicate queries are
        deduplicated, and distinct queries that share an id are ranked separately. Rows and queries with
        nulls are ignored, an empty vector scores 0, and the result is empty if there are no rows or no queries.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        queries = filter_valid_vectors(queries)
        grid = SearchGrid.measure(queries, self.rows)

        def search_tile(
            query_batch: pa.RecordBatch, shard: Iterator[pa.RecordBatch]
        ) -> pa.RecordBatch:
            query_points = Points.of(query_batch, grid)
            top_k = TopKAccumulator(len(query_batch), k)
            for batch in shard:
                search_with_pruning(
                    query_points, Points.of(batch, grid), top_k, skip_own_id
                )
            query_indices, ids, scores = top_k.entries()
            query_columns = {
                "query_id": query_batch["vec_id"].take(query_indices),
                "fingerprint": query_batch["fingerprint"].take(query_indices),
            }
            return pa.record_batch({**query_columns, "vec_id": ids, "score": scores})

        schema = "query_id bigint, fingerprint bigint, vec_id bigint, score bigint"
        tile_results = grid.search(
            _with_distances(prepare_queries(queries), self.pivots),
            self.rows,
            search_tile,
            schema,
        )
        return merge_top_k(tile_results, k, "query_id", "fingerprint").select(
            "query_id", "rank", "vec_id", "score"
        )
