import os
import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearsay.llm.packing import (
    fill_windows,
    solve_subset_sum,
    pack_sequences,
    explode_pieces,
)
from hearsay.llm.tokens import Encoder, read_tokenizer
from tests.llm.texts import make_documents_df, make_edge_case_rows, make_random_text
from tests.support.tables import collect_tuples

TEXT_FRAGMENTS = [*"  \n\t\r\x1c\x85\xa0 　'sa1é漢😀<—", "'ll", " the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library(file_name):
    tokenizer_json = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/{file_name}")
    encoder = Encoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(["ignored", *texts])[1:])
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_ids_match()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 5), max_size=4),
    st.integers(0, 70),
)
def test_subset_sum_is_optimal(length_counts, capacity):
    solution = solve_subset_sum(length_counts.items(), capacity)
    sums = (
        np.dot(list(length_counts), counts)
        for counts in product(*(range(count + 1) for count in length_counts.values()))
    )
    assert all(count <= length_counts[length] for length, count in solution.items())
    assert sum(length * count for length, count in solution.items()) == max(
        total for total in sums if total <= capacity
    )


def test_fill_windows_beats_first_fit_and_splits_only_when_needed():
    def get_piece_lengths(doc_lengths, max_slack):
        return [
            sorted(piece.length for piece in window)
            for window in fill_windows(doc_lengths, 10, max_slack)
        ]

    assert get_piece_lengths([5, 4, 3, 3, 3, 2], max_slack=0) == [[2, 3, 5], [3, 3, 4]]
    assert get_piece_lengths([6, 6, 6], max_slack=4) == [[6], [6], [6]]
    assert get_piece_lengths([6, 6, 6], max_slack=3) == [[4, 6], [2, 6]]
    assert get_piece_lengths([20, 23], max_slack=0) == [[10], [10], [10], [10], [3]]


def test_packed_sequences_round_trip_to_documents(spark, tokenizer):
    rng = random.Random(12)
    rows = [
        (i, make_random_text(rng, rng.randrange(150))) for i in range(300)
    ] + make_edge_case_rows()
    sequences_df = pack_sequences(
        make_documents_df(spark, rows),
        end_id=1,
        capacity=128,
        max_slack=2,
        pool_bytes=100_000,
    )

    packed = collect_tuples(sequences_df)
    restored = defaultdict(list)
    for _, ids, pieces in packed:
        ids = np.frombuffer(ids, "<u4").tolist()
        assert [piece["offset"] for piece in pieces] + [len(ids)] == [
            0,
            *np.cumsum([p["length"] for p in pieces]),
        ]
        for doc_id, start, length, doc_tokens, offset in (
            piece.values() for piece in pieces
        ):
            restored[doc_id] += [
                (doc_tokens, *indexed_token)
                for indexed_token in enumerate(ids[offset : offset + length], start)
            ]
    expected = defaultdict(list)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected[doc_id] += [
            (len(ids), *indexed_token) for indexed_token in enumerate(ids)
        ]
    assert {key: sorted(ids) for key, ids in restored.items()} == {
        key: sorted(ids) for key, ids in expected.items()
    }

    sizes = {sequence_id: len(ids) // 4 for sequence_id, ids, _ in packed}
    pool_ids = {sequence_id >> 32 for sequence_id in sizes}
    assert len(sizes) == len(packed) and max(sizes.values()) == 128
    assert (
        sum(size < 126 for size in sizes.values()) <= len(pool_ids)
        and len(pool_ids) > 1
    )

    reordered_df = pack_sequences(
        make_documents_df(spark, rows[::-1]).coalesce(1), 1, 128, 2, pool_bytes=100_000
    )
    assert sorted(row[:2] for row in collect_tuples(reordered_df)) == sorted(
        row[:2] for row in packed
    )


def test_duplicate_rows_do_not_skew_pools(spark):
    sequences_df = pack_sequences(
        make_documents_df(spark, [(1, "same")] * 3_000 + [(2, None)]),
        1,
        64,
        64,
        pool_bytes=20_000,
    )
    pieces = collect_tuples(
        explode_pieces(sequences_df).select("doc_id", "sequence_id")
    )
    assert Counter(doc_id for doc_id, _ in pieces) == {1: 3_000, 2: 1}
    assert max(Counter(sequence_id >> 32 for _, sequence_id in pieces).values()) < 400


def test_handles_empty_input(spark):
    assert pack_sequences(make_documents_df(spark, []), end_id=1).isEmpty()
