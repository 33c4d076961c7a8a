"""Mine hard negatives for contrastive training, sharing candidate lists among similar anchors (Abuzaid et al. 2019).

Anchors are clustered by direction. If every member is within an angle r of its cluster's centroid, and a
row x is at an angle t from it, then the score of any member u with x is at most |u| |x| cos(max(t - r, 0)).
Rows are sorted by this upper bound once per cluster. The members scan the list together, with one matrix
product per stride, and each stops early once the bound shows that no remaining row can change its result.

The first search finds the positives. A second finds the negatives that score just below each positive.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from hearsay.functions.columns import sql
from hearsay.llm.corpus import materialise, workspace
from hearsay.llm.vectors import (
    HIGHEST,
    LOWEST,
    SearchGrid,
    TopKAccumulator,
    prepare_queries,
    merge_top_k,
    to_padded_matrix,
    squared_norms,
    filter_valid_vectors,
)

ANCHORS_PER_CLUSTER = 32
_KMEANS_ITERATIONS = 4
# Added to every cosine. Rounding error in the angles, which is largest near zero, stays well below this.
_ROUNDING_TOLERANCE = 1e-5
_MAX_SCORES_PER_CHUNK = 1 << 18
_INITIAL_STRIDE = 64
_CANDIDATE_SCHEMA = (
    "anchor_id bigint, fingerprint bigint, band bigint, vec_id bigint, score bigint"
)


@dataclass(frozen=True)
class MiningConfig:
    positives: int = 5
    negatives: int = 5
    # Inclusive bounds on a negative's score, as a percentage of its positive's score.
    least_percent: int = 80
    most_percent: int = 100

    def __post_init__(self):
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.least_percent <= self.most_percent < 200
        ):
            raise ValueError(
                "counts must be positive, and the percentages in order and from 0 to 199"
            )


class LabelledVectors:
    """Task-local vectors with their ids and labels. The direction of a zero vector is the zero vector."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.labels = labels
        self.vectors = vectors
        self.norms = np.sqrt(squared_norms(vectors))
        self.directions = vectors / np.maximum(self.norms, 1)[:, None]

    @classmethod
    def of(cls, batch: pa.RecordBatch, grid: SearchGrid) -> LabelledVectors:
        return cls(
            batch["vec_id"].to_numpy(), batch["label"].to_numpy(), grid.matrix(batch)
        )


def _angles_to_centre(directions: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ centroid, -1, 1))


@dataclass(frozen=True)
class Cluster:
    members: np.ndarray
    centre: np.ndarray
    radius: float

    def bounds(self, rows: LabelledVectors) -> np.ndarray:
        """Return an upper bound on each row's score with any unit-length cluster member."""
        return rows.norms * (
            np.cos(
                np.maximum(
                    _angles_to_centre(rows.directions, self.centre) - self.radius, 0
                )
            )
            + _ROUNDING_TOLERANCE
        )


def cluster_directions(directions: np.ndarray, max_clusters: int) -> list[Cluster]:
    """Build at most `max_clusters` clusters using spherical k-means with farthest-first initialisation."""
    seeds = []
    max_similarity = np.where(directions.any(axis=1), -np.inf, np.inf)
    for _ in range(max_clusters):
        seeds.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, directions @ directions[seeds[-1]])
    centroids = directions[seeds]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = (directions @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, directions)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    groups = (
        (np.flatnonzero(assignments == cluster_id), centroids[cluster_id])
        for cluster_id in np.unique(assignments)
    )
    return [
        Cluster(
            members, centroid, _angles_to_centre(directions[members], centroid).max()
        )
        for members, centroid in groups
    ]


class BandedTopKSearch:
    """Find the top `k` rows per anchor and score band, among other rows with the same or a different label.

    `lows` and `highs` have one row per anchor and one column per band. Each cell has its own top-k list in `leaders`.
    """

    def __init__(
        self,
        anchors: LabelledVectors,
        lows: np.ndarray,
        highs: np.ndarray,
        k: int,
        same_label: bool,
    ):
        self._anchors = anchors
        self._same_label = same_label
        self._lows = np.where(lows <= highs, lows, HIGHEST)
        self._highs = highs
        self._clusters = cluster_directions(
            anchors.directions, math.ceil(len(lows) / ANCHORS_PER_CLUSTER)
        )
        self.leaders = TopKAccumulator(lows.size, k)

    def meet(self, rows: LabelledVectors) -> int:
        """Scan `rows` for every cluster, update the top-k lists, and return the number of scores computed."""
        return sum(self._walk(cluster, rows) for cluster in self._clusters)

    def _walk(self, cluster: Cluster, rows: LabelledVectors) -> int:
        bounds = cluster.bounds(rows)
        active_members = cluster.members
        order = np.argsort(-bounds)
        if self._same_label:
            order = order[
                np.isin(rows.labels[order], self._anchors.labels[active_members])
            ]
        num_scores = offset = 0
        while offset < len(order):
            active_members = active_members[
                self._anchors.norms[active_members] * bounds[order[offset]]
                >= self._least_useful(active_members)
            ]
            if not len(active_members):
                break
            stride = max(
                min(
                    offset + _INITIAL_STRIDE,
                    _MAX_SCORES_PER_CHUNK // len(active_members),
                ),
                1,
            )
            row_indices = order[offset : offset + stride]
            self._offer(active_members, rows, row_indices)
            num_scores = num_scores + len(active_members) * len(row_indices)
            offset = offset + stride
        return num_scores

    def _least_useful(self, members: np.ndarray) -> np.ndarray:
        """Return, for each member, the minimum score that could still enter the top k of any band."""
        return np.maximum(
            self.leaders.bars.reshape(self._lows.shape)[members], self._lows[members]
        ).min(axis=1)

    def _offer(
        self, members: np.ndarray, rows: LabelledVectors, row_indices: np.ndarray
    ) -> None:
        anchors = self._anchors
        ids = rows.ids[row_indices]
        num_bands = self._lows.shape[1]
        scores = (anchors.vectors[members] @ rows.vectors[row_indices].T).astype(
            np.int64
        )
        label_matches = anchors.labels[members, None] == rows.labels[row_indices]
        eligible = (
            label_matches & (anchors.ids[members, None] != ids)
            if self._same_label
            else ~label_matches
        )
        for band in range(num_bands):
            in_band = (self._lows[members, band, None] <= scores) & (
                scores <= self._highs[members, band, None]
            )
            self.leaders.offer(
                members * num_bands + band, scores, ids, eligible & in_band
            )


def _top_k_per_band(
    grid: SearchGrid, anchors: DataFrame, rows: DataFrame, k: int, same_label: bool
) -> DataFrame:
    """Run `BandedTopKSearch` over all rows, for anchors with `lows` and `highs` arrays.

    Returns the `_CANDIDATE_SCHEMA` columns plus `rank`.
    """

    def search_tile(
        anchor_block: pa.RecordBatch, shard: Iterator[pa.RecordBatch]
    ) -> pa.RecordBatch:
        num_bands = anchor_block["lows"].value_lengths().to_numpy().max()
        lows = to_padded_matrix(anchor_block["lows"], num_bands, np.int64, HIGHEST)
        highs = to_padded_matrix(anchor_block["highs"], num_bands, np.int64, LOWEST)
        search = BandedTopKSearch(
            LabelledVectors.of(anchor_block, grid), lows, highs, k, same_label
        )
        for batch in shard:
            search.meet(LabelledVectors.of(batch, grid))
        cell_indices, ids, scores = search.leaders.entries()
        anchor_indices, band_indices = np.divmod(cell_indices, num_bands)
        anchor_columns = {
            "anchor_id": anchor_block["vec_id"].take(anchor_indices),
            "fingerprint": anchor_block["fingerprint"].take(anchor_indices),
        }
        return pa.record_batch(
            {**anchor_columns, "band": band_indices, "vec_id": ids, "score": scores}
        )

    return merge_top_k(
        grid.search(anchors, rows, search_tile, _CANDIDATE_SCHEMA),
        k,
        "anchor_id",
        "fingerprint",
        "band",
    )


def _with_score_bands(
    anchors: DataFrame, positives: DataFrame, config: MiningConfig
) -> DataFrame:
    """Return anchors that have positives, with one score band per positive in rank order. Decimals keep the bounds exact."""

    def bounds_expr(rounding_fn: str, percent: int) -> str:
        return f"transform(found, each -> bigint({rounding_fn}(each.positive_score * 0.01 * {percent})))"

    sorted_positives = sort_array(collect_list(struct("band", "positive_score"))).alias(
        "found"
    )
    band_columns = sql(
        lows=bounds_expr("ceil", config.least_percent),
        highs=bounds_expr("floor", config.most_percent),
    )
    positives_by_anchor = positives.groupBy(
        *sql(vec_id="anchor_id"), "fingerprint"
    ).agg(sorted_positives)
    return anchors.join(
        positives_by_anchor.select("vec_id", "fingerprint", *band_columns),
        ["vec_id", "fingerprint"],
    )


def mine_hard_negatives(
    anchors: DataFrame, vectors: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return training triplets: `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`, `negative_score`.

    Both inputs have a `vec_id`, a `vector` and an integer `label`. Rows are ranked by their inner product with
    the anchor, descending, then by id, ascending. An anchor's positives are the top rows with the same label and
    a different id. Each positive is paired with the top rows of other labels that score within the configured
    percentage range of its score, or fewer if not enough qualify. A positive with a score below zero gets none.

    Rows and anchors containing nulls are ignored, and an empty vector scores 0. Duplicate rows are ranked
    separately. Identical anchors are deduplicated, while distinct anchors sharing an id each get their own triplets.
    The result is empty if either input is empty.
    """
    anchors, rows = (
        filter_valid_vectors(df.withColumn("label", expr("bigint(label)")), "label")
        for df in (anchors, vectors)
    )
    with workspace(rows.sparkSession) as materialise_temp:
        anchors, rows = materialise_temp(prepare_queries(anchors)), materialise_temp(
            rows
        )
        grid = SearchGrid.measure(anchors, rows)
        unbounded_anchors = anchors.select(
            "*", *sql(lows=f"array({LOWEST}L)", highs=f"array({HIGHEST}L)")
        )
        top_matches = _top_k_per_band(
            grid, unbounded_anchors, rows, config.positives, same_label=True
        )
        positive_columns = sql(
            band="rank - 1L", positive_id="vec_id", positive_score="score"
        )
        positives = materialise_temp(
            top_matches.select("anchor_id", "fingerprint", *positive_columns)
        )
        banded_anchors = _with_score_bands(anchors, positives, config)
        negatives = _top_k_per_band(
            grid, banded_anchors, rows, config.negatives, same_label=False
        )
        triplets = negatives.join(
            positives, ["anchor_id", "fingerprint", "band"]
        ).selectExpr(
            "anchor_id",
            "positive_id",
            "rank",
            "vec_id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )
        return materialise(triplets)
