"""Integer quantisation of embeddings and tiled search of a set of queries against all rows.

A vector table has a `vec_id` and an integer `vector` column. Rows with a null id, a null vector or a null
component are ignored. Shorter vectors are treated as zero-padded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    lit,
    row_number,
    transform,
    when,
    xxhash64,
)

from hearsay.llm.arrays import concat_ranges
from hearsay.runtime import get_parallelism
from hearsay.sources.tables import Table

EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<double>, label bigint")

LOWEST, HIGHEST = -(2**63), 2**63 - 1
# Target vector components per task, for the queries held in memory and for the rows streamed against them.
QUERY_COMPONENTS = 1 << 20
ROW_COMPONENTS = 1 << 23
_MAX_SQUARED_NORM = 2**62

# Callback that receives a tile's queries and an iterator over its row batches.
TileSearch = Callable[[pa.RecordBatch, Iterator[pa.RecordBatch]], pa.RecordBatch]


def quantise(embedding_col: str, steps: int = 256) -> Column:
    """Map each component x to `floor(steps * x)`, or null if not finite. Integer sums avoid rounding error."""
    components = col(embedding_col).cast("array<double>")
    return transform(components, lambda x: when(F.abs(x) < math.inf, floor(x * steps)))


def filter_valid_vectors(vectors_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `vec_id`, `vector` and `extra_cols`, dropping rows with a null value or a null vector component."""
    typed_df = vectors_df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"), *extra_cols
    )
    return typed_df.dropna().where("size(array_compact(vector)) = size(vector)")


def prepare_queries(vectors_df: DataFrame) -> DataFrame:
    """Deduplicate the rows and add a `fingerprint` hash to distinguish rows that share an id."""
    return vectors_df.distinct().withColumn(
        "fingerprint", xxhash64(*vectors_df.columns)
    )


@dataclass(frozen=True)
class SearchGrid:
    """Input statistics that determine the tiling and numeric type of a search."""

    queries: int
    rows: int
    dimensions: int
    squared_norm: float

    @classmethod
    def measure(cls, queries: DataFrame, rows: DataFrame) -> SearchGrid:
        """Compute the input statistics. Raise `ValueError` if inner products could overflow 64 bits."""
        combined_df = queries.selectExpr("vector", "true AS asks").union(
            rows.selectExpr("vector", "false")
        )
        grid = cls(
            *combined_df.selectExpr(
                "count_if(asks)",
                "count_if(NOT asks)",
                "greatest(max(size(vector)), 1)",
                "coalesce(max(aggregate(vector, 0D, (total, x) -> total + double(x) * x)), 0)",
            ).first()
        )
        if grid.squared_norm > _MAX_SQUARED_NORM:
            raise ValueError(
                "the scores of these vectors overflow 64 bits; quantise them in fewer steps"
            )
        return grid

    @property
    def dtype(self) -> type:
        """The fastest dtype that represents every partial sum of an inner product exactly."""
        if self.squared_norm < 2**24:
            return np.float32
        return np.float64 if self.squared_norm < 2**52 else np.int64

    def matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        return to_padded_matrix(batch["vector"], self.dimensions, self.dtype)

    def search(
        self, queries: DataFrame, rows: DataFrame, search_tile: TileSearch, schema: str
    ) -> DataFrame:
        """Run `search_tile` as one task per combination of query block and row shard.

        Both sides are partitioned by a hash that includes the id, so duplicate vectors or labels cause no skew.
        """
        num_blocks = max(
            math.ceil(self.queries * self.dimensions / QUERY_COMPONENTS), 1
        )
        min_shards = math.ceil(self.rows * self.dimensions / ROW_COMPONENTS)
        num_shards = max(
            min_shards, math.ceil(get_parallelism(rows.sparkSession) / num_blocks)
        )
        block_start = f"pmod(fingerprint, {num_blocks}) * {num_shards}"
        shard = f"pmod(xxhash64(vec_id, vector), {num_shards})"
        query_tiles = expr(
            f"explode(sequence({block_start}, {block_start} + {num_shards - 1}))"
        )
        row_tiles = expr(
            f"explode(sequence({shard}, {num_blocks * num_shards - 1}, {num_shards}))"
        )
        tiled_queries_df = queries.select(
            "*", lit(False).alias("is_row"), query_tiles.alias("tile")
        )
        tiled_rows_df = rows.select(
            "*", lit(True).alias("is_row"), row_tiles.alias("tile")
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_batches, batches = [], iter(batches)
            for batch in batches:
                first_row = batch["is_row"].false_count
                query_batches.append(batch[:first_row])
                if first_row < len(batch) and any(map(len, query_batches)):
                    yield search_tile(
                        pa.concat_batches(query_batches),
                        chain([batch[first_row:]], batches),
                    )
                query_batches = list(filter(len, query_batches))

        return (
            tiled_queries_df.unionByName(tiled_rows_df, allowMissingColumns=True)
            .repartitionById(num_blocks * num_shards, col("tile").cast("int"))
            .sortWithinPartitions("is_row")
            .mapInArrow(search_partition, schema)
        )


def to_padded_matrix(
    lists: pa.ListArray, width: int, dtype: type, filler: int = 0
) -> np.ndarray:
    """Convert lists to the rows of a matrix, right-padded to `width` with `filler`."""
    matrix = np.full((len(lists), width), filler, dtype)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.square(matrix, dtype=np.float64).sum(axis=1)


class TopKAccumulator:
    """Tracks the `k` highest scores seen so far in each group, breaking ties by smallest id."""

    def __init__(self, num_groups: int, k: int):
        self.scores = np.full((num_groups, k), LOWEST)
        self.ids = np.zeros((num_groups, k), np.int64)

    @property
    def bars(self) -> np.ndarray:
        """The per-group score threshold below which a candidate cannot enter the top k."""
        return self.scores[:, -1]

    def offer(
        self, groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, mask: np.ndarray
    ) -> None:
        """Merge the `scores` selected by `mask` into the top k. `groups` has one unique, ascending index per row."""
        k = self.scores.shape[1]
        row_idx, col_idx = np.nonzero(mask & (scores >= self.bars[groups, None]))
        updated_groups = groups[np.unique(row_idx)]
        candidate_groups = np.concatenate(
            [groups[row_idx], np.repeat(updated_groups, k)]
        )
        candidate_scores = np.concatenate(
            [scores[row_idx, col_idx], self.scores[updated_groups].ravel()]
        )
        candidate_ids = np.concatenate(
            [
                np.broadcast_to(ids, scores.shape)[row_idx, col_idx],
                self.ids[updated_groups].ravel(),
            ]
        )
        order = np.lexsort((candidate_ids, ~candidate_scores, candidate_groups))
        top_k = order[
            concat_ranges(
                np.searchsorted(candidate_groups[order], updated_groups),
                np.full(len(updated_groups), k),
            )
        ].reshape(-1, k)
        self.scores[updated_groups], self.ids[updated_groups] = (
            candidate_scores[top_k],
            candidate_ids[top_k],
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group index, id and score of every filled slot."""
        is_filled = self.scores > LOWEST
        return (
            np.nonzero(is_filled)[0].copy(),
            self.ids[is_filled],
            self.scores[is_filled],
        )


def merge_top_k(candidates_df: DataFrame, k: int, *group_cols: str) -> DataFrame:
    """Return each group's top `k` rows across all tiles with their `rank`, by descending `score`, then `vec_id`."""
    window = Window.partitionBy(*group_cols).orderBy(desc("score"), "vec_id")
    return candidates_df.withColumn("rank", row_number().over(window)).where(
        col("rank") <= k
    )
