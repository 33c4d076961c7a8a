import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearsay.llm import plans
from hearsay.llm import vectors as vector_tiles
from hearsay.llm.hard_negatives import (
    LabelledVectors,
    MiningConfig,
    BandedTopKSearch,
    cluster_directions,
    mine_hard_negatives,
)
from hearsay.llm.vectors import EMBEDDINGS, HIGHEST, LOWEST
from tests.llm.points import (
    make_clustered_vectors,
    is_usable,
    make_edge_case_vectors,
    rank_by_score,
    make_random_vectors,
    vectors,
)
from tests.support.faults import losing_executors
from tests.support.tables import assert_rows_equal, read_rows


def brute_force_triplets(anchors, rows, config=MiningConfig()) -> list[tuple]:
    rows, expected = list(filter(is_usable, rows)), []
    for anchor_id, vector, label in {
        (row[0], tuple(row[1]), row[2]) for row in filter(is_usable, anchors)
    }:
        positives = rank_by_score(
            vector, [row for row in rows if row[2] == label and row[0] != anchor_id]
        )
        negatives = rank_by_score(vector, [row for row in rows if row[2] != label])
        for positive_id, positive_score in positives[: config.positives]:
            hard_negatives = [
                pair
                for pair in negatives
                if config.least_percent * positive_score
                <= 100 * pair[1]
                <= config.most_percent * positive_score
            ]
            for rank, (negative_id, negative_score) in enumerate(
                hard_negatives[: config.negatives], 1
            ):
                expected.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    )
                )
    return expected


def make_labelled(matrix, label=0) -> LabelledVectors:
    return LabelledVectors(np.arange(len(matrix)), np.full(len(matrix), label), matrix)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(0, 999),
    st.integers(1, 4),
    st.sampled_from([0, 1, 300, 10**8]),
    st.integers(1, 30),
)
def test_member_scores_never_exceed_cluster_upper_bound(
    seed, dimensions, max_abs_value, n_clusters
):
    rows = make_labelled(
        np.random.default_rng(seed).integers(
            -max_abs_value, max_abs_value + 1, (30, dimensions)
        )
    )
    clusters = cluster_directions(rows.directions, n_clusters)
    assert sorted(np.concatenate([cluster.members for cluster in clusters])) == list(
        range(30)
    )
    for cluster in clusters:
        scores = rows.vectors[cluster.members] @ rows.vectors.T
        assert (
            rows.norms[cluster.members, None] * cluster.bounds(rows) >= scores
        ).all()


def test_search_terminates_early_on_clustered_data():
    anchors = make_clustered_vectors(1, 400)
    rows = make_clustered_vectors(2, 4_000)
    search = BandedTopKSearch(
        make_labelled(anchors),
        np.full((400, 1), LOWEST),
        np.full((400, 1), HIGHEST),
        5,
        same_label=False,
    )

    n_scored = search.meet(make_labelled(rows, label=1))

    assert (
        search.leaders.ids
        == np.argsort(-anchors @ rows.T, axis=1, kind="stable")[:, :5]
    ).all()
    assert n_scored < 0.3 * 400 * 4_000


@pytest.mark.parametrize(
    ("reach", "rules"),
    [
        (3, MiningConfig()),
        (10**5, MiningConfig(2, 7, 50, 120)),
        (10**9, MiningConfig()),
    ],
)
def test_triplets_match_brute_force_across_many_tiles(spark, monkeypatch, reach, rules):
    monkeypatch.setattr(vector_tiles, "QUERY_COMPONENTS", 30_000)
    rows = make_random_vectors(reach, 300, 3, reach) + make_edge_case_vectors()
    anchors = [row for row in rows if (row[0] or 0) % 2 == 0]
    expected = brute_force_triplets(anchors, rows, rules)
    assert len(expected) > 1_000
    assert_rows_equal(
        mine_hard_negatives(vectors(spark, anchors), vectors(spark, rows), rules),
        expected,
    )


def test_score_band_is_inclusive_and_empty_for_scores_below_zero(spark):
    positives = [(1, [10], 0), (2, [0], 0), (3, [-10], 0)]
    negatives = [
        (vec_id, [score], 1)
        for vec_id, score in enumerate([11, 10, 8, 7, 0, -8, -9, -10], 10)
    ]
    triplets_df = mine_hard_negatives(
        vectors(spark, [(0, [1], 0), (99, [1], 5)]),
        vectors(spark, positives + negatives),
    )
    assert_rows_equal(
        triplets_df, [(0, 1, 1, 11, 10, 10), (0, 1, 2, 12, 10, 8), (0, 2, 1, 14, 0, 0)]
    )


def test_triplets_match_brute_force_despite_executor_loss(spark, data_root):
    rows = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]], row["label"])
        for row in read_rows(data_root / "sf0.01", EMBEDDINGS)
    ]
    with losing_executors(spark):
        triplets_df = plans.build_training_triples(
            EMBEDDINGS.load(spark, data_root / "sf0.01")
        )
    assert_rows_equal(
        triplets_df,
        brute_force_triplets([row for row in rows if row[0] % 100 == 0], rows),
    )


def test_empty_candidates_or_anchors(spark):
    vectors_df = vectors(spark, make_random_vectors(4, 9, 2, 5))
    empty_df = vectors(spark, [])
    assert (
        mine_hard_negatives(vectors_df, empty_df).isEmpty()
        and mine_hard_negatives(empty_df, vectors_df).isEmpty()
    )
