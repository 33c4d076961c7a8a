import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearsay.llm import vectors as vector_tiles
from hearsay.llm.pivot_search import (
    PivotTable,
    Points,
    search_with_pruning,
    pivot_distances,
    score_upper_bounds,
    select_farthest_pivots,
)
from hearsay.llm.vectors import (
    SearchGrid,
    TopKAccumulator,
    prepare_queries,
    quantise,
    squared_norms,
    filter_valid_vectors,
)
from tests.llm.points import (
    make_clustered_vectors,
    is_usable,
    make_edge_case_vectors,
    rank_by_score,
    make_random_vectors,
    vectors,
)
from tests.support.tables import assert_rows_equal, frame, collect_tuples


def brute_force_top_k(queries, rows, k, skip_own_id=True) -> list[tuple]:
    rows = [row for row in rows if is_usable(row[:2])]
    expected = []
    for query_id, vector in {
        (row[0], tuple(row[1])) for row in queries if is_usable(row[:2])
    }:
        candidates = [row for row in rows if row[0] != query_id or not skip_own_id]
        expected += [
            (query_id, rank, *neighbour)
            for rank, neighbour in enumerate(rank_by_score(vector, candidates)[:k], 1)
        ]
    return expected


def make_points(matrix, pivots) -> Points:
    return Points(
        np.arange(len(matrix)),
        matrix,
        squared_norms(matrix),
        pivot_distances(matrix.astype(float), pivots),
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(0, 999),
    st.integers(1, 4),
    st.sampled_from([1, 300, 10**8]),
    st.sampled_from([0, 10**8]),
)
def test_upper_bounds_hold_under_worst_case_rounding(
    seed, dimensions, max_magnitude, shift
):
    matrix = np.random.default_rng(seed).integers(
        -max_magnitude, max_magnitude + 1, (30, dimensions)
    )
    matrix[::2] += shift
    points = make_points(matrix, select_farthest_pivots(matrix.astype(float), 6))
    assert (score_upper_bounds(points, points.ids, points) >= matrix @ matrix.T).all()


def test_prunes_most_rows_of_clustered_data():
    matrix = make_clustered_vectors(1, 4_000)
    queries = make_clustered_vectors(2, 50)
    pivots = select_farthest_pivots(matrix, 32)
    top_k = TopKAccumulator(50, 5)

    num_scored = search_with_pruning(
        make_points(queries, pivots),
        make_points(matrix, pivots),
        top_k,
        skip_own_id=False,
    )

    assert (
        top_k.ids == np.argsort(-queries @ matrix.T, axis=1, kind="stable")[:, :5]
    ).all()
    assert num_scored < 0.2 * 50 * 4_000


@pytest.mark.parametrize("reach", [2, 10**5, 10**9])
def test_search_matches_brute_force_across_many_tiles(spark, monkeypatch, reach):
    monkeypatch.setattr(vector_tiles, "QUERY_COMPONENTS", 4_000)
    monkeypatch.setattr(vector_tiles, "ROW_COMPONENTS", 30_000)
    rows = make_random_vectors(reach, 300, 3, reach) + make_edge_case_vectors()
    queries = [row for row in rows if (row[0] or 0) % 10 == 0]
    table = PivotTable.build(vectors(spark, rows), pivots=4, sample_rows=40)
    assert_rows_equal(
        table.search(vectors(spark, queries), 5), brute_force_top_k(queries, rows, 5)
    )


def test_external_queries_return_all_rows_when_fewer_than_k(spark):
    rows = make_random_vectors(3, 4, 2, 5)
    queries = [(1, [1, 2, 3], None)]
    result_df = PivotTable.build(vectors(spark, rows)).search(
        vectors(spark, queries), 9, skip_own_id=False
    )
    assert_rows_equal(result_df, brute_force_top_k(queries, rows, 9, skip_own_id=False))


def test_duplicate_vectors_are_partitioned_evenly(spark):
    vectors_df = filter_valid_vectors(
        vectors(spark, [(i, [1, 2], 0) for i in range(4_000)])
    )
    queries_df = prepare_queries(vectors_df.where("vec_id < 3"))

    def count_tile_rows(query_block, shard):
        return pa.record_batch(
            {"queries": [len(query_block)], "rows": [sum(map(len, shard))]}
        )

    tiles = collect_tuples(
        SearchGrid.measure(queries_df, vectors_df).search(
            queries_df, vectors_df, count_tile_rows, "queries bigint, rows bigint"
        )
    )
    assert len(tiles) == 8 and all(
        num_queries == 3 and 400 < num_rows < 600 for num_queries, num_rows in tiles
    )


def test_quantisation_floors_components_and_rejects_non_finite_values(spark):
    embeddings = [
        [0.5, -0.001, 0.999],
        [1.0, math.nan],
        [math.inf],
        [-math.inf],
        [None],
        None,
        [],
    ]
    embeddings_df = frame(
        spark, "vec_id int, embedding array<float>", list(enumerate(embeddings))
    )
    assert_rows_equal(
        filter_valid_vectors(embeddings_df.withColumn("vector", quantise("embedding"))),
        [(0, [128, -1, 255]), (6, [])],
    )


def test_handles_empty_inputs_and_raises_on_int64_overflow(spark):
    vectors_df = vectors(spark, make_random_vectors(4, 3, 2, 5))
    empty_df = vectors(spark, [])
    table = PivotTable.build(vectors_df)
    assert (
        PivotTable.build(empty_df).search(vectors_df, 5).isEmpty()
        and table.search(empty_df, 5).isEmpty()
    )
    with pytest.raises(ValueError, match="overflow"):
        table.search(vectors(spark, [(1, [2**40], 0)]), 5)
