"""Helpers for building small synthetic vector datasets."""

import numpy as np

from tests.support.tables import frame

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>, label int"
# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "fingerprint",
    "tile",
    "is_row",
    "distances",
    "score",
    "rank",
    "lows",
    "band",
    "a.b",
)


def make_random_vectors(
    seed: int, count: int, dimensions: int, max_abs_value: int
) -> list[tuple]:
    """Generate random vector rows with three labels. A small `max_abs_value` produces many ties."""
    rng = np.random.default_rng(seed)
    vectors = rng.integers(
        -max_abs_value, max_abs_value + 1, (count, dimensions)
    ).tolist()
    return list(
        zip(
            rng.permutation(count).tolist(), vectors, rng.integers(0, 3, count).tolist()
        )
    )


def make_clustered_vectors(seed: int, count: int) -> np.ndarray:
    """Generate 32-dimensional vectors clustered around eight centroids."""
    centroids = np.random.default_rng(0).normal(size=(8, 32))
    rng = np.random.default_rng(seed)
    return np.floor(
        40 * centroids[rng.integers(0, 8, count)] + 3 * rng.normal(size=(count, 32))
    )


def make_edge_case_vectors() -> list[tuple]:
    """Return rows covering nulls, zero/empty/short/long vectors, duplicate rows and a duplicate ID."""
    null_rows = [
        (None, [9, 9, 9], 0),
        (1000, None, 0),
        (1010, [9, None, 9], 1),
        (1020, [3, 3, 3], None),
    ]
    irregular_rows = [
        (1030, [0, 0, 0], 0),
        (1040, [], 1),
        (1050, [4], 2),
        (1060, [1] * 300, 0),
        (1061, [2] * 300, 1),
    ]
    return [
        *null_rows,
        *irregular_rows,
        *[(1070, [3, 2, 3], 1)] * 2,
        (1080, [3, 0, -3], 0),
        (1080, [-3, 3, 0], 2),
        (-10, [1], 0),
    ]


def is_usable(row: tuple) -> bool:
    return None not in row and None not in row[1]


def rank_by_score(query_vector: list[int], rows) -> list[tuple[int, int]]:
    """Return (id, dot product) pairs sorted by descending score, breaking ties by ID."""
    scores = [
        (row[0], sum(left * right for left, right in zip(query_vector, row[1])))
        for row in rows
    ]
    return sorted(scores, key=lambda pair: (-pair[1], pair[0]))


def vectors(spark, rows):
    return (
        frame(spark, VECTOR_SCHEMA, rows)
        .selectExpr("*", *(f"7 AS `{name}`" for name in CONFLICTING_COLUMNS))
        .repartition(3)
    )
