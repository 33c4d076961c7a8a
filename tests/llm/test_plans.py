"""End-to-end tests for the predefined plans and the corpus pipeline, using tables on disk."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hearsay.llm import plans
from hearsay.llm.corpus import BENCHMARK, DOCUMENTS
from hearsay.llm.identifiers import IDENTIFIER_KINDS
from hearsay.llm.tokens import read_tokenizer
from tests.llm.test_lsh_forest import brute_force_clusters
from tests.llm.test_personal_data import reference_spans
from tests.llm.texts import (
    make_documents_df,
    mutate_text,
    make_edge_case_rows,
    make_random_text,
    run_reference_sql,
)
from tests.support.faults import losing_executors
from tests.support.tables import (
    assert_rows_equal,
    read_rows,
    collect_tuples,
    write_rows,
)


@pytest.fixture
def tables_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def texts(tables_dir) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_rows(tables_dir, DOCUMENTS)}


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (plans.repetition_rules, plans.REPETITION_COUNTS_SQL),
        (plans.warc_round_trip, plans.ARCHIVED_PAGES_SQL),
        (plans.nearest_vectors, plans.NEAREST_VECTORS_SQL),
    ],
    ids=["repetition", "archive", "vectors"],
)
def test_plans_match_reference_sql_despite_executor_loss(
    spark, tables_dir, plan, statement
):
    columns, expected = run_reference_sql(statement, tables_dir)
    with losing_executors(spark):
        assert_rows_equal(plan(spark, tables_dir).select(*columns), expected)


def test_jaccard_join_matches_brute_force_despite_executor_loss(
    spark, tables_dir, texts
):
    with losing_executors(spark):
        clusters_df = plans.jaccard_join(spark, tables_dir)
    assert_rows_equal(clusters_df, brute_force_clusters(list(texts.items())))


def test_personal_data_counts_and_digests_match_reference(spark, tables_dir, texts):
    rows = collect_tuples(plans.personal_data(spark, tables_dir))
    assert sorted(row[0] for row in rows) == sorted(texts)
    for doc_id, *counts, digest, spans, num_discovered in rows:
        expected = [":".join(map(str, span)) for span in reference_spans(texts[doc_id])]
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in IDENTIFIER_KINDS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(spans.split(",")) and spans.count(":") == 2 * (
            len(expected) + num_discovered
        )


def test_packed_piece_checksums_match_token_ids(spark, tables_dir, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    packed_token_counts = Counter()
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    for doc_id, start, length, checksum, doc_tokens, _, offset in collect_tuples(
        plans.sequence_packing(spark, tables_dir)
    ):
        assert checksum == zlib.crc32(
            np.array(ids_by_doc[doc_id][start : start + length], "<u4")
        )
        assert doc_tokens == len(ids_by_doc[doc_id]) and offset + length <= 2048
        packed_token_counts[doc_id] += length
    assert packed_token_counts == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }


def test_shard_manifest_has_size_and_checksum_of_every_document(
    spark, tables_dir, texts
):
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        plans.ring_sharding(spark, tables_dir).select("doc_id", "size", "text_crc32"),
        expected,
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, tables_dir, texts
):
    scores = collect_tuples(
        plans.language_model_scores(spark, tables_dir).where("held_out")
    )
    assert {row[0] for row in scores} == {
        doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 5 == 1
    }
    assert sum(row[-1] for row in scores) > sum(row[-2] for row in scores)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(17)
    first, second, third, footer, benchmark_text = (
        make_random_text(rng, num_words) for num_words in (120, 90, 70, 12, 30)
    )
    near_duplicate = "\n".join(
        " ".join(half)
        for half in np.array_split(mutate_text(rng, first, 1).split(" "), 2)
    )
    texts = {
        1: f"{first}\n{footer}",
        2: f"{footer}\n{second}",
        3: "buy now " * 60,
        4: None,
        5: f"{first}\n{footer}",
        6: f"{near_duplicate} {footer}",
        7: f"{make_random_text(rng, 60)} {mutate_text(rng, benchmark_text, 3)}",
        9: f"{third}\n{make_random_text(rng, 49)}",
        8: third,
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    write_rows(DOCUMENTS.path(tmp_path), DOCUMENTS, rows + rows[-1:])
    write_rows(BENCHMARK.path(tmp_path), BENCHMARK, [(1, benchmark_text)])

    pieces = collect_tuples(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids")
    )

    decode = Tokenizer.from_str(read_tokenizer()).decode
    decoded = sorted(
        (doc_id, decode(np.frombuffer(ids, "<u4")[:-1].tolist()))
        for doc_id, ids in pieces
    )
    assert decoded == [(1, texts[1]), (2, second), (8, third)]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for table in (DOCUMENTS, BENCHMARK):
        write_rows(table.path(tmp_path), table, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows(spark, tables_dir, name, stage):
    input_df = make_documents_df(spark, make_edge_case_rows())
    result_df = stage(spark, input_df, tables_dir)
    if name == "packing":
        assert result_df.where("start = 0").count() == len(make_edge_case_rows())
    else:
        expected_counts = {
            "quality_rules": 7,
            "line_dedup": 14,
            "near_duplicates": 10,
            "decontamination": 14,
        }
        assert (result_df.dtypes, result_df.count()) == (
            input_df.dtypes,
            expected_counts[name],
        )
