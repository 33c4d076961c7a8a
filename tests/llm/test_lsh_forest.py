import random
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from hearsay.llm import lsh_forest
from hearsay.llm.arrays import flatten_values
from hearsay.llm.forest_tiles import ForestConfig, compute_signatures
from hearsay.llm.lsh_forest import drop_near_duplicates, jaccard_classes
from tests.llm.texts import (
    make_documents_df,
    mutate_text,
    make_edge_case_rows,
    make_random_text,
    with_extra_columns,
    split_words,
)
from tests.support.tables import assert_rows_equal


def brute_force_clusters(rows) -> list[tuple]:
    def build_shingles(text):
        words = split_words((text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    shingle_sets = [build_shingles(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for left, right in combinations(range(len(rows)), 2):
        if 9 * len(shingle_sets[left] & shingle_sets[right]) >= 4 * (
            len(shingle_sets[left]) + len(shingle_sets[right])
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            if clusters[left] is not clusters[right]:
                for i in (merged := clusters[left] | clusters[right]):
                    clusters[i] = merged
    cluster_ids = [
        min((rows[i][0] for i in cluster if rows[i][0] is not None), default=None)
        for cluster in clusters
    ]
    return [
        (doc_id, cluster_id, count)
        for (doc_id, _), cluster_id, count in zip(rows, cluster_ids, link_counts)
    ]


def test_clusters_and_link_counts_match_brute_force(spark):
    """A small block size splits large nodes into many tiles, which must not drop or double-count any pair."""
    rng = random.Random(7)
    texts, chained_text, shared_passage = (
        [],
        make_random_text(rng, 200),
        make_random_text(rng, 150),
    )
    for n_copies in (1, 2, 3, 5, 60):
        original = make_random_text(rng, 200)
        texts += [
            original.upper(),
            *(mutate_text(rng, original, rng.randrange(5)) for _ in range(n_copies)),
        ]
    texts += [chained_text := mutate_text(rng, chained_text, 3) for _ in range(30)]
    texts += [f"{shared_passage} {make_random_text(rng, 50)}" for _ in range(30)]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "a b c d e f g x",
        "x y",
        "x  y",
        "y x",
    ]
    rows = [*enumerate(rng.sample(texts, len(texts))), *make_edge_case_rows()]
    expected = brute_force_clusters(rows)
    config = ForestConfig(block_texts=8)

    assert_rows_equal(jaccard_classes(make_documents_df(spark, rows), config), expected)
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows[: len(texts)]), config
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        {(cluster_id,) for _, cluster_id, _ in expected[: len(texts)]},
    )


def test_dense_cluster_skips_pairwise_comparison_but_searches_same_depths_as_isolated_pair(
    spark,
):
    rng = random.Random(8)
    dense_text = make_random_text(rng, 1_000)
    isolated_text = make_random_text(rng, 300)
    rows = [
        *enumerate(
            [
                *(mutate_text(rng, dense_text, 1) for _ in range(200)),
                isolated_text,
                mutate_text(rng, isolated_text, 4),
            ]
        )
    ]
    active_counts_by_depth = {}
    original_tiles = lsh_forest._tiles

    def spy_tiles(members_df, config, depth):
        active_counts_by_depth[depth] = members_df.count()
        assert (
            original_tiles(members_df, config, depth)
            .select("member")
            .distinct()
            .count()
            <= 2
        )
        return original_tiles(members_df, config, depth)

    with mock.patch.object(lsh_forest, "_tiles", spy_tiles):
        clusters_df = jaccard_classes(
            make_documents_df(spark, rows), ForestConfig(block_texts=64)
        )
    assert active_counts_by_depth == {8: 202, 7: 202, 6: 202}
    assert_rows_equal(
        clusters_df.groupBy("class_id", "n_links").count(), [(0, 199, 200), (200, 1, 2)]
    )


def test_cluster_stops_shortening_prefixes_at_target_recall(spark):
    rng = random.Random(11)
    tight_cluster_text = make_random_text(rng, 400)
    loose_cluster_text = make_random_text(rng, 400)
    rows = [
        *enumerate(
            mutate_text(rng, *args)
            for args in [(tight_cluster_text, 1)] * 60 + [(loose_cluster_text, 4)] * 20
        )
    ]
    tiled_counts_by_depth = {}
    original_tiles = lsh_forest._tiles

    def spy_tiles(members_df, config, depth):
        tiled_counts_by_depth[depth] = (
            original_tiles(members_df, config, depth)
            .select("member")
            .distinct()
            .count()
        )
        return original_tiles(members_df, config, depth)

    with mock.patch.object(lsh_forest, "_tiles", spy_tiles):
        assert_rows_equal(
            jaccard_classes(make_documents_df(spark, rows)), brute_force_clusters(rows)
        )
    assert tiled_counts_by_depth == {8: 80, 7: 20, 6: 20}


def test_finds_single_bridge_edge_between_dense_clusters(spark):
    """Each bridge pair is at the threshold and shares no leaf. One links two dense cores, the other two looser clusters."""
    rng = random.Random(10)
    config = ForestConfig()
    texts = []
    for n_added in (1, 11):
        prefix = make_random_text(rng, 84)
        variants = [f"{prefix} v{i} {make_random_text(rng, 9)}" for i in range(300)]
        signatures = flatten_values(
            compute_signatures(pa.array(variants), config)["signature"], np.uint16
        )[0].reshape(300, config.trees, -1)
        endpoint_indices = np.argwhere(
            (signatures[:, None] != signatures).any(axis=3).all(axis=2)
        )[0]
        for endpoint in (variants[i] for i in endpoint_indices):
            texts += [
                endpoint,
                *(
                    f"{endpoint} more{i} {make_random_text(rng, n_added - 1)}"
                    for i in range(40)
                ),
            ]
    rows = list(enumerate(texts))
    expected = brute_force_clusters(rows)

    assert len({cluster_id for _, cluster_id, _ in expected}) == 2
    assert_rows_equal(jaccard_classes(make_documents_df(spark, rows), config), expected)


def test_keeps_one_row_per_cluster(spark):
    rng = random.Random(9)
    first, second, third = (make_random_text(rng, 200) for _ in range(3))
    unique_rows = [(1, first), (4, second), (None, third), (6, "")]
    duplicate_rows = [
        (2, mutate_text(rng, first, 1)),
        (None, first),
        (4, second),
        (None, third),
        (7, None),
    ]
    assert_rows_equal(
        drop_near_duplicates(make_documents_df(spark, unique_rows + duplicate_rows)),
        with_extra_columns(unique_rows),
    )


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_rejects_too_few_trees_for_target_recall():
    with pytest.raises(ValueError, match="enough trees"):
        ForestConfig(trees=2)
