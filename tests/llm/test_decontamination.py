import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearsay.llm import leak_matching
from hearsay.llm.corpus import BENCHMARK
from hearsay.llm.decontamination import drop_contaminated, find_leaks, flag_contaminated
from hearsay.llm.leak_matching import (
    BenchmarkItems,
    LeakRules,
    NormalizedWords,
    SeedMatcher,
    smith_waterman,
)
from tests.llm.texts import (
    make_documents_df,
    mutate_text,
    make_edge_case_rows,
    make_random_text,
    with_extra_columns,
)
from tests.support.tables import assert_rows_equal, frame, collect_tuples

sequences = st.lists(st.integers(2, 5), min_size=1, max_size=14)


def best_local_alignment_score(left_tokens, right_tokens) -> int:
    scores = np.zeros((len(left_tokens) + 1, len(right_tokens) + 1), int)
    for row, left in enumerate(left_tokens, 1):
        for column, right in enumerate(right_tokens, 1):
            match_score = (
                leak_matching.MATCH if left == right else leak_matching.MISMATCH
            )
            gap_score = (
                max(scores[row - 1, column], scores[row, column - 1])
                + leak_matching.GAP
            )
            scores[row, column] = max(
                0, scores[row - 1, column - 1] + match_score, gap_score
            )
    return scores.max()


@settings(max_examples=300, deadline=None, database=None)
@given(sequences, sequences)
def test_smith_waterman_matches_reference_implementation(item, passage):
    [score], [start], [end] = smith_waterman(
        np.array([[*item, 0]]), np.array([[*passage, 1, 1]])
    )
    assert (
        score
        == best_local_alignment_score(item, passage)
        == best_local_alignment_score(item, passage[start:end])
    )


def test_finds_exact_reformatted_edited_and_partial_copies(spark):
    rng = random.Random(10)
    items = [make_random_text(rng, 40) for _ in range(6)] + ["zip zap zup zop"]
    words = items[3].split(" ")
    copies = [
        items[0],
        "“" + items[1].upper().replace(" ", ",\n") + "”",
        mutate_text(rng, items[2], 10),
        " ".join([*words[:12], "quite", "so", *words[12:25], *words[28:]]),
        " ".join(items[4].split(" ")[20:33]),
        " ".join(items[5].split(" ")[20:28]),
        items[6],
    ]
    rows = [
        (doc_id, f"{make_random_text(rng, 90)} {copy} {make_random_text(rng, 90)}")
        for doc_id, copy in enumerate(copies)
    ]
    benchmark_df = frame(
        spark,
        BENCHMARK.schema,
        [*enumerate(items), (0, items[0]), (7, None), (8, ""), (9, "one")],
    )

    leaks_df = find_leaks(
        make_documents_df(spark, rows + make_edge_case_rows()),
        benchmark_df,
        block_bytes=500,
    )

    leaks_by_doc = {
        row[0]: row[1:]
        for row in collect_tuples(
            leaks_df.select("doc_id", "item_id", "similarity", "start", "end")
        )
    }
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id"),
        [(doc_id, doc_id) for doc_id in (0, 1, 2, 3, 4, 6)] + [(10_003, 9)],
    )
    assert (
        leaks_by_doc[0][1]
        == leaks_by_doc[1][1]
        == 1
        > leaks_by_doc[3][1]
        > leaks_by_doc[2][1]
        > 0.5
    )
    assert [rows[doc_id][1][slice(*leaks_by_doc[doc_id][2:])] for doc_id in (0, 1)] == [
        items[0],
        copies[1][1:-1],
    ]


def test_flags_widely_leaked_item_but_not_common_phrase(spark):
    rng = random.Random(11)
    item = make_random_text(rng, 30)
    phrase = "which of the following is"
    benchmark_df = frame(
        spark,
        BENCHMARK.schema,
        [(None, item), (2, f"{phrase} {make_random_text(rng, 20)}"), (3, item)],
    )
    contaminated_rows = [
        (doc_id, f"{make_random_text(rng, 20)} {item}")
        for doc_id in (*range(300), None)
    ]
    clean_rows = [
        (doc_id, f"{phrase} {make_random_text(rng, 40)}") for doc_id in range(300, 400)
    ] + make_edge_case_rows()
    documents_df = make_documents_df(
        spark, contaminated_rows + contaminated_rows[:1] + clean_rows
    )

    assert_rows_equal(
        drop_contaminated(documents_df, benchmark_df), with_extra_columns(clean_rows)
    )
    flag_counts_df = (
        flag_contaminated(documents_df, benchmark_df)
        .groupBy("contaminated", "n_items", "similarity")
        .count()
    )
    assert_rows_equal(
        flag_counts_df, [(True, 2, 1.0, 302), (False, 0, 0.0, len(clean_rows))]
    )


@pytest.mark.parametrize("n_edited, n_verbatim", [(300, 0), (1, 300)])
def test_finds_edited_copies_regardless_of_leak_frequency(spark, n_edited, n_verbatim):
    rng = random.Random(12)
    items = [make_random_text(rng, 40) for _ in range(2)]
    # Synthetic edits: the first pattern leaves no 7-gram intact, and the second leaves a single trigram.
    edit_patterns = [range(6, 40, 7), range(3, 40, 3)]
    cases = []
    for item_id, (item, edit_positions) in enumerate(zip(items, edit_patterns)):
        copy = " ".join(
            f"new{i}" if i in edit_positions else word
            for i, word in enumerate(item.split())
        )
        cases += [
            (item_id, copy, best_local_alignment_score(item.split(), copy.split()))
        ] * n_edited
        cases += [(item_id, item, 80)] * n_verbatim
    rows = [
        (doc_id, f"{make_random_text(rng, 20)} {text} end")
        for doc_id, (_, text, _) in enumerate(cases)
    ]

    leaks_df = find_leaks(
        make_documents_df(spark, rows),
        frame(spark, BENCHMARK.schema, list(enumerate(items))),
    )

    expected = [
        (doc_id, item_id, int(score))
        for doc_id, (item_id, _, score) in enumerate(cases)
    ]
    assert_rows_equal(leaks_df.select("doc_id", "item_id", "score"), expected)


def test_boilerplate_causes_no_false_positives_or_negatives(spark):
    rng = random.Random(13)
    instruction = make_random_text(rng, 15)
    prefix = make_random_text(rng, 15)
    long_item = make_random_text(rng, 3_000)
    questions = [make_random_text(rng, n_words) for n_words in (10, 10, 10, 10, 2)]
    items = [f"{instruction} {question}" for question in questions] + [
        f"{prefix} {make_random_text(rng, 200)}",
        long_item,
    ]
    copies = [
        instruction,
        prefix,
        questions[4],
        items[0],
        questions[1],
        items[4],
        mutate_text(rng, long_item, 300),
    ]
    rows = [
        (doc_id, f"start {copy} end")
        for doc_id, copy in enumerate([*copies, long_item[1_000:1_240]])
    ]

    leaks_df = find_leaks(
        make_documents_df(spark, rows),
        frame(spark, BENCHMARK.schema, list(enumerate(items))),
    )

    assert_rows_equal(
        leaks_df.select("doc_id", "item_id"), [(3, 0), (4, 1), (5, 4), (6, 6), (7, 6)]
    )


def test_handles_short_items_and_scripts_without_spaces(spark):
    # The questions are synthetic.
    chinese = "小明有五个苹果，给了小红2个之后，他还剩下多少个𠀀苹果？"
    thai = "เมืองหลวงของประเทศนี้คืออะไร"
    benchmark_df = frame(
        spark, BENCHMARK.schema, list(enumerate([chinese, thai, "zip zap", "yes"]))
    )
    texts = [
        f"今天的练习{chinese}请回答",
        f"ถาม{thai}ครับ",
        "so Zip, zap!",
        chinese.replace("小红", "老师"),
        "小明有书",
    ]

    leaks_df = find_leaks(
        make_documents_df(spark, list(enumerate(texts + ["yes we can"] * 30))),
        benchmark_df,
    )

    assert_rows_equal(
        leaks_df.select("doc_id", "item_id", "start"),
        [(0, 0, 5), (1, 1, 3), (2, 2, 3), (3, 0, 0)],
    )


def test_phrase_shared_by_all_items_and_documents_yields_few_candidates():
    rng = random.Random(14)
    items, texts = (
        [
            f"{make_random_text(rng, 15)} of the following {make_random_text(rng, 15)}"
            for _ in range(1_000)
        ]
        for _ in "12"
    )
    empty_shared_ngrams = pa.array([[]] * len(items), pa.list_(pa.int64()))
    block = BenchmarkItems(
        pa.record_batch(
            {"item_id": range(len(items)), "text": items, "shared": empty_shared_ngrams}
        ),
        LeakRules(),
    )
    words = NormalizedWords(pa.array(texts))
    matcher = SeedMatcher(block, np.arange(len(block.numbers)))
    assert (
        sum(len(candidates) for candidates, _ in matcher.candidates(words))
        < len(items) * len(texts) / 1_000
    )


@pytest.mark.parametrize(
    "rules",
    [LeakRules(), LeakRules(rare_count=0, rare_share=0)],
    ids=["rare", "common"],
)
def test_recall_against_brute_force_alignment(spark, rules):
    rng = random.Random(15)
    items = [make_random_text(rng, rng.randrange(14, 60)).split() for _ in range(20)]
    texts = []
    for _ in range(400):
        edit_rate = rng.uniform(0, 0.5)
        edit_options = (
            [[word], [], ["new"], [word, "more"]] for word in rng.choice(items)
        )
        copy = [
            word
            for options in edit_options
            for word in rng.choices(
                options, [3 - 3 * edit_rate, edit_rate, edit_rate, edit_rate]
            )[0]
        ]
        texts.append(
            [
                *make_random_text(rng, 10).split(),
                *copy,
                *make_random_text(rng, 110 - len(copy)).split(),
            ]
        )
    expected = {}
    for item_id, item in enumerate(items):
        scores = smith_waterman(np.array([item] * len(texts)), np.array(texts))[0]
        contaminated_ids = np.flatnonzero(
            scores >= leak_matching.MATCH * rules.words_needed(len(item))
        )
        expected |= {(doc_id, item_id): scores[doc_id] for doc_id in contaminated_ids}

    document_rows, benchmark_rows = (
        list(enumerate(map(" ".join, token_lists))) for token_lists in (texts, items)
    )
    leaks_df = find_leaks(
        make_documents_df(spark, document_rows),
        frame(spark, BENCHMARK.schema, benchmark_rows),
        rules,
    )

    actual = {
        (doc_id, item_id): score
        for doc_id, item_id, score in collect_tuples(
            leaks_df.select("doc_id", "item_id", "score")
        )
    }
    print(f"found {len(actual)} of {len(expected)} leaks")
    assert (
        actual.items() <= expected.items() and len(actual) >= 0.9 * len(expected) > 300
    )


def test_empty_documents_or_benchmark(spark):
    items = [(1, "a b c d e f g h")]
    assert flag_contaminated(
        make_documents_df(spark, []), frame(spark, BENCHMARK.schema, items)
    ).isEmpty()
    assert_rows_equal(
        drop_contaminated(
            make_documents_df(spark, items), frame(spark, BENCHMARK.schema, [])
        ),
        with_extra_columns(items),
    )
