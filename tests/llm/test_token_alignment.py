import hashlib
import os
import random
import re
from collections import Counter
from functools import cache
from itertools import accumulate, chain, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hearsay.llm import plans, token_alignment
from hearsay.llm.corpus import DOCUMENTS
from hearsay.llm.token_alignment import (
    align_texts,
    align_tokens,
    count_links,
    score_links,
    split_at_shared_boundaries,
)
from hearsay.llm.vocabularies import (
    BYTE_LEVEL_FILE,
    SENTENCE_PIECE_FILE,
    VocabularyFile,
)
from tests.llm.texts import make_documents_df, make_edge_case_rows, make_random_text
from tests.support.faults import losing_executors
from tests.support.tables import assert_rows_equal, frame, read_rows, write_rows

ALIGNMENT_SCHEMA = (
    "doc_id bigint, a_ids binary, b_ids binary, a_sizes binary, b_sizes binary"
)
# Synthetic fragments: whitespace, special-token strings, and characters that encode to multiple tokens.
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "▁",
    "\x00",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
    "'s",
    "é",
    "語",
    "😀",
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_level = Tokenizer.from_file(tokenizer_path(BYTE_LEVEL_FILE))
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(
        model_file=tokenizer_path(SENTENCE_PIECE_FILE)
    )


@cache
def vocabularies() -> list:
    return [
        VocabularyFile.read(None, name).load()
        for name in (BYTE_LEVEL_FILE, SENTENCE_PIECE_FILE)
    ]


def reference_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Encode the whole text with both reference tokenizers and group the tokens at their shared end offsets."""
    if not text:
        return []
    byte_level, sentence_piece = libraries()
    encoded = byte_level.encode(f" {text}", add_special_tokens=False)
    b_ids = sentence_piece.encode(text)
    pieces = [
        (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in sentence_piece.id_to_piece(b_ids)
    ]
    if b"".join(pieces) != f" {text}".encode():
        return []
    a_ends, b_ends = (
        {end: i for i, end in enumerate(accumulate(map(len, tokens), initial=0))}
        for tokens in (encoded.tokens, pieces)
    )
    a_ids = encoded.ids
    shared_ends = sorted(a_ends.keys() & b_ends.keys())
    return [
        (a_ids[a_ends[start] : a_ends[end]], b_ids[b_ends[start] : b_ends[end]])
        for start, end in pairwise(shared_ends)
    ]


def pack_int32_columns(*columns: list[int]) -> tuple[bytes, ...]:
    return tuple(np.array(column, "<i4").tobytes() for column in columns)


def groups_to_columns(groups) -> tuple[bytes, ...]:
    sides = [[group[side] for group in groups] for side in (0, 1)]
    return pack_int32_columns(
        *([*chain(*side)] for side in sides), *([*map(len, side)] for side in sides)
    )


def reference_report(rows) -> list[tuple]:
    groups_per_doc = [reference_groups(text) for _, text in rows]
    links_per_doc = [
        [pair for group in groups for pair in product(*group)]
        for groups in groups_per_doc
    ]
    counts = Counter(pair for links in links_per_doc for pair in set(links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    report = []
    for (doc_id, _), groups, links in zip(rows, groups_per_doc, links_per_doc):
        serialised = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        link_scores = sum(counts[pair] == max_counts[pair[0]] for pair in links), sum(
            counts[pair] for pair in links
        )
        digest = serialised and hashlib.sha256(serialised.encode()).hexdigest()
        report.append(
            (
                doc_id,
                *(len(column) // 4 for column in groups_to_columns(groups)[:3]),
                len(links),
                *link_scores,
                digest,
            )
        )
    return report


@settings(max_examples=400, deadline=None, database=None)
@given(st.text("aaabbbst", max_size=120))
def test_splits_exactly_at_shared_boundaries(labels):
    """Each label marks what ends at that byte: an A token (a), a B token (b), both (s), or a whole text (t)."""
    labels = np.array(list(f"t{labels}t"))
    a_ends, b_ends, shared_ends, text_ends = (
        np.flatnonzero(np.isin(labels, list(kinds)))
        for kinds in ("ast", "bst", "st", "t")
    )
    groups = split_at_shared_boundaries(
        a_ends[1:],
        b_ends[1:],
        a_ends.searchsorted(text_ends),
        b_ends.searchsorted(text_ends),
    )
    assert (
        a_ends[groups[0]].tolist() == b_ends[groups[1]].tolist() == shared_ends.tolist()
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.lists(
            st.sampled_from([*TEXT_FRAGMENTS, "tokens"]) | st.text(max_size=4)
        ).map("".join)
    )
)
def test_batch_alignment_matches_per_text_reference(texts):
    columns = align_texts(pa.array(texts, pa.string()), *vocabularies())
    actual = list(zip(*(column.to_pylist() for column in columns.values())))
    assert actual == [groups_to_columns(reference_groups(text)) for text in texts]


def test_tokenizers_can_be_swapped_and_invalid_utf8_yields_no_tokens(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    invalid_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF') AS text")
    paths = tokenizer_path(SENTENCE_PIECE_FILE), tokenizer_path(BYTE_LEVEL_FILE)
    aligned_df = align_tokens(
        docs_df.unionByName(invalid_df, allowMissingColumns=True), *paths
    )
    swapped_rows = [
        (doc_id, *groups_to_columns([group[::-1] for group in reference_groups(text)]))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(aligned_df, [*swapped_rows, (1, *groups_to_columns([]))])


@pytest.mark.parametrize("frequent_pairs", [1, 700])
def test_report_is_independent_of_broadcast_pair_limit(
    spark, tmp_path, monkeypatch, frequent_pairs
):
    monkeypatch.setattr(token_alignment, "MAX_FREQUENT_PAIRS", frequent_pairs)
    monkeypatch.setattr(token_alignment, "_LINKS_AT_ONCE", 1_000)
    rng = random.Random(21)
    rows = [
        (i, f"{make_random_text(rng, 30)}{fragment}{make_random_text(rng, 5)}")
        for i, fragment in enumerate(TEXT_FRAGMENTS)
    ]
    rows += make_edge_case_rows()
    write_rows(
        DOCUMENTS.path(tmp_path), DOCUMENTS, [(*row, None, None, None) for row in rows]
    )
    assert_rows_equal(plans.token_alignment(spark, tmp_path), reference_report(rows))


def test_report_matches_reference_despite_executor_loss(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(data_root / "sf0.001", DOCUMENTS)
    ]
    with losing_executors(spark):
        report_df = plans.token_alignment(spark, data_root / "sf0.001")
    assert_rows_equal(report_df, reference_report(rows))


def test_counts_large_group_without_materialising_links_and_marks_ties_as_best(spark):
    size = 200_000
    large_group = pack_int32_columns([7] * size, [8, 9] * size, [size], [2 * size])
    small_group = pack_int32_columns([7], [3], [1], [1])
    aligned_df = frame(spark, ALIGNMENT_SCHEMA, [(1, *large_group), (2, *small_group)])
    counts_df = count_links(aligned_df.where("doc_id = 1"))
    assert_rows_equal(counts_df, [(7, 8, 1, True), (7, 9, 1, True)])
    scores_df = score_links(
        aligned_df.selectExpr("*", "5 AS row", "6 AS row_id"), counts_df
    )
    assert_rows_equal(scores_df, [(1, 5, 6, *[2 * size**2] * 3), (2, 5, 6, 1, 0, 0)])


def test_handles_empty_input(spark, tmp_path):
    write_rows(DOCUMENTS.path(tmp_path), DOCUMENTS, [])
    assert plans.token_alignment(spark, tmp_path).isEmpty()
