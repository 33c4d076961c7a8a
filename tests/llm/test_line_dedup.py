import random
import re
from fractions import Fraction
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from hearsay.llm import corpus, line_dedup
from hearsay.llm.line_dedup import drop_similar_lines
from hearsay.runtime import session_settings, with_session_conf
from tests.llm.texts import (
    VOCABULARY,
    make_documents_df,
    mutate_text,
    make_edge_case_rows,
    make_random_text,
    with_extra_columns,
    split_words,
)
from tests.support.tables import assert_rows_equal, frame, collect_tuples


@pytest.fixture(autouse=True)
def crowded_slots(monkeypatch):
    """Shrink the word frequency table to force hash collisions, which must not affect results."""
    monkeypatch.setattr(line_dedup, "RARITY_SLOTS", 256)


def reference_line_dedup(rows, threshold: Fraction) -> list[tuple]:
    seen_word_sets, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        retained_lines = []
        for line in (text or "").split("\n"):
            words = frozenset(split_words(line))
            if not words or all(
                len(words & other) < threshold * len(words | other)
                for other in seen_word_sets
            ):
                retained_lines.append(line)
            seen_word_sets.add(words)
        results[doc_id, text] = text and "\n".join(retained_lines)
    return [(doc_id, results[doc_id, text]) for doc_id, text in rows]


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_similarity_join_matches_brute_force(spark, threshold):
    rng = random.Random(3)
    originals = [
        " ".join(rng.sample(VOCABULARY, size))
        for size in (1, 2, 4, 5, 9, 18, 45, 50, 125, 135, 400) * 2
    ]

    def make_variant():
        words = rng.choice(originals).split(" ")
        n_removed, n_added = (rng.randint(0, len(words) // 4) for _ in range(2))
        words = words[n_removed:] + rng.sample(VOCABULARY, n_added)
        return rng.choice([" ", "\t", "  "]).join(rng.sample(words, len(words)))

    rows = [
        (doc_id, "\n".join([make_variant(), "", make_variant(), make_variant()]))
        for doc_id in range(120)
    ] + make_edge_case_rows()
    expected = reference_line_dedup(rows, Fraction(threshold))
    assert_rows_equal(
        drop_similar_lines(make_documents_df(spark, rows), float(threshold)),
        with_extra_columns(expected),
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "LANE_SEATS", 64)
    rng = random.Random(4)
    long_line, short_line = (
        " ".join(rng.sample(VOCABULARY, size)) for size in (40, 12)
    )
    rows = [
        (doc_id, f"{mutate_text(rng, long_line, 1)}\n{mutate_text(rng, short_line, 1)}")
        for doc_id in range(1_000)
    ]
    pair_counts = []
    original_candidates = line_dedup._candidates

    def spy_candidates(*args):
        pair_counts.append(original_candidates(*args).count())
        return original_candidates(*args)

    monkeypatch.setattr(line_dedup, "_candidates", spy_candidates)
    assert_rows_equal(
        drop_similar_lines(make_documents_df(spark, rows)),
        with_extra_columns(reference_line_dedup(rows, Fraction("0.8"))),
    )
    assert sum(pair_counts) < 30 * len(rows)


def test_drops_emptied_documents_and_uses_no_python_udfs(spark):
    first = make_random_text(random.Random(5), 12)
    second = make_random_text(random.Random(6), 12)
    rows = [
        (1, first, 99),
        (2, f"{first}\n \n", 99),
        (3, f"{first}\n{second}", 99),
        (4, None, None),
        (5, " ", 1),
    ]
    with mock.patch.object(corpus, "_write", wraps=corpus._write) as write_spy:
        result_df = drop_similar_lines(
            frame(spark, "doc_id int, text string, n_chars int", rows), min_words_left=1
        )
    assert_rows_equal(result_df, [rows[0], (3, second, len(second)), *rows[3:]])

    step_dfs = [call.args[0] for call in write_spy.call_args_list] + [result_df]
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in step_dfs]
    assert not any(
        name in plan for plan in plans for name in ("Python", "Arrow", "Pandas")
    )
    assert not any(
        re.search(r"scalar-subquery#\d+ \[\] AS rarity", plan) for plan in plans
    )


def test_prefix_joins_reuse_exchanges(spark):
    rows = [
        (doc_id, f"a{doc_id} b{doc_id} c{doc_id} d{doc_id} e{doc_id}")
        for doc_id in range(2_000)
    ]
    filters = line_dedup._JaccardFilters(4, 5)
    hashed_df = line_dedup._hash_lines(
        line_dedup._lines(make_documents_df(spark, rows))
    )
    sets_df = line_dedup._build_distinct_sets(
        hashed_df, line_dedup._build_frequency_table(hashed_df), filters
    )
    candidates_df = line_dedup._find_candidates(corpus.materialise(sets_df), filters)
    non_adaptive_df = with_session_conf(
        candidates_df, {"spark.sql.adaptive.enabled": "false"}
    )
    assert (
        non_adaptive_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 4
    )


def test_skewed_token_is_spread_across_partitions(spark):
    candidates_df = spark.range(6_000).selectExpr(
        "xxhash64(id) AS set_id", "int(if(id < 2000, -1, id div 2)) AS token"
    )
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        positions_df = line_dedup._assign_bucket_positions(candidates_df).withColumn(
            "task", spark_partition_id()
        )
        assert_rows_equal(
            positions_df.where("seat BETWEEN 0 AND crowd - 1").groupBy("crowd").count(),
            [(2, 4_000), (2_000, 2_000)],
        )
        assert (
            max(
                size
                for _, size, _ in collect_tuples(
                    positions_df.groupBy("task").agg(count("*"), F.max("seat"))
                )
            )
            < 600
        )


def test_empty_input(spark):
    assert drop_similar_lines(make_documents_df(spark, [])).isEmpty()
