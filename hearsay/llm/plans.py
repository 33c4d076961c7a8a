"""Predefined reports over a directory of corpus tables. Each report is a function of `(spark, tables_dir)`."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from importlib.resources import files
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id, size, struct

from hearsay.functions.columns import sql
from hearsay.llm.arrays import flatten_values, sizes_to_offsets, concat_ranges
from hearsay.llm.corpus import BENCHMARK, DOCUMENTS, PAGES, materialise
from hearsay.llm.decontamination import flag_contaminated
from hearsay.llm.hard_negatives import mine_hard_negatives
from hearsay.llm.identifiers import IDENTIFIER_KINDS
from hearsay.llm.language_model import LanguageModel
from hearsay.llm.line_dedup import drop_similar_lines
from hearsay.llm.lsh_forest import jaccard_classes
from hearsay.llm.packing import pack_sequences, explode_pieces
from hearsay.llm.personal_data import find_personal_data
from hearsay.llm.pivot_search import PivotTable
from hearsay.llm.repetition import evaluate_repetition
from hearsay.llm.sharding import assign_shards
from hearsay.llm.token_alignment import (
    align_tokens,
    iter_alignment_blocks,
    count_links,
    with_small_batches,
    score_links,
    unpack_alignments,
)
from hearsay.llm.vectors import EMBEDDINGS, quantise
from hearsay.llm.warc import WarcArchive, resolve_revisits
from hearsay.runtime import new_scratch_path

EOS_TOKEN_ID = 1
NUM_SHARDS = 24
IS_HELD_OUT = "crc32(binary(string(doc_id))) % 5 <=> 1"
IS_ANCHOR = "vec_id % 100 = 0"
IS_QUERY = "vec_id % 50 = 0"
NUM_NEIGHBOURS = 5

# Independent DuckDB reference queries for `warc_round_trip`, `nearest_vectors` and the counts in `repetition_rules`.
ARCHIVED_PAGES_SQL = (files(__package__) / "sql/archived_pages.sql").read_text("utf-8")
NEAREST_VECTORS_SQL = (files(__package__) / "sql/nearest_vectors.sql").read_text(
    "utf-8"
)
REPETITION_COUNTS_SQL = (files(__package__) / "sql/repetition_counts.sql").read_text(
    "utf-8"
)


def jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return jaccard_classes(DOCUMENTS.load(spark, tables_dir))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each document's personal data as `kind:start:end`, with counts and a digest of format-validated spans."""

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    detections = find_personal_data(DOCUMENTS.load(spark, tables_dir))
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(proven, span -> span.kind = '{kind}')))"
        for kind in IDENTIFIER_KINDS
    }
    return detections.withColumn(
        "proven", expr("filter(spans, span -> span.by_form)")
    ).select(
        "doc_id",
        *sql(
            **count_exprs,
            base_sha256=f"sha2({format_spans_sql('proven')}, 256)",
            spans=format_spans_sql("spans"),
        ),
        (size(detections["spans"]) - size("proven"))
        .cast("bigint")
        .alias("n_discovered"),
    )


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = explode_pieces(
        pack_sequences(DOCUMENTS.load(spark, tables_dir), EOS_TOKEN_ID)
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def ring_sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a shard manifest balanced by document count, with each text's stored size and checksum."""
    manifest = DOCUMENTS.load(spark, tables_dir).select(
        "doc_id",
        *sql(
            size="coalesce(octet_length(text), 0) + 8L",
            text_crc32="crc32(binary(coalesce(text, '')))",
        ),
    )
    return assign_shards(manifest, "doc_id", NUM_SHARDS).selectExpr(
        *manifest.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the training quality filter."""
    return evaluate_repetition(DOCUMENTS.load(spark, tables_dir))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all documents, removing lines that are near duplicates of an earlier line in the corpus."""
    return drop_similar_lines(DOCUMENTS.load(spark, tables_dir))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document with a language model trained on 80% of the corpus and with a unigram baseline."""
    documents = DOCUMENTS.load(spark, tables_dir)
    model = LanguageModel.train(documents.where(f"NOT ({IS_HELD_OUT})"))
    return model.score(documents).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.train_tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
    )


def warc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive, read them back and summarise each page."""
    archive = WarcArchive(spark, new_scratch_path(spark, "warc"))
    archive.write(PAGES.load(spark, tables_dir))
    summary = struct(
        *sql(
            payload_bytes="bigint(length(payload))", payload_digest="sha2(payload, 256)"
        )
    )
    return resolve_revisits(archive.read(), summary).select(
        "page_id", "content.*", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each document contains a copy of a benchmark item, and where."""
    return flag_contaminated(
        DOCUMENTS.load(spark, tables_dir), BENCHMARK.load(spark, tables_dir)
    )


def _hash_alignments(batch: pa.RecordBatch) -> Iterator[str]:
    """Yield the SHA-256 of each alignment serialised as `a1,a2|b1;a3|b2,b3`, or an empty string if it has no tokens."""
    (a_ids, _), (b_ids, _), (a_sizes, group_offsets), (b_sizes, _) = unpack_alignments(
        batch
    )
    side_offsets = sizes_to_offsets(np.column_stack([a_sizes, b_sizes]).ravel())
    ids = np.empty(side_offsets[-1], np.int32)
    (
        ids[concat_ranges(side_offsets[:-1:2], a_sizes)],
        ids[concat_ranges(side_offsets[1::2], b_sizes)],
    ) = (a_ids, b_ids)
    id_strings = pc.binary_join_element_wise(
        pa.array(np.arange(ids.max(initial=0) + 1)).cast(pa.string()), ",", ""
    )
    buffer, byte_offsets = flatten_values(id_strings.take(ids))
    buffer = buffer.copy()
    side_starts = byte_offsets[side_offsets]
    buffer[side_starts[1::2] - 1], buffer[side_starts[2::2] - 1] = b"|;"
    for start, end in pairwise(side_starts[2 * group_offsets]):
        yield hashlib.sha256(buffer[start : end - 1]).hexdigest() if start < end else ""


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how the two default tokenizers align on each document, and how frequent its links are in the corpus."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_alignment_blocks(batches):
            yield pa.record_batch(
                {
                    "row_no": batch["row_no"],
                    "groups_sha256": list(_hash_alignments(batch)),
                }
            )

    aligned = align_tokens(DOCUMENTS.load(spark, tables_dir))
    alignments = materialise(
        aligned.withColumn("row_no", monotonically_increasing_id())
    )
    count_columns = sql(
        n_a="length(a_ids) div 4",
        n_b="length(b_ids) div 4",
        n_groups="length(a_sizes) div 4",
    )
    return (
        with_small_batches(alignments)
        .mapInArrow(hash_batches, "row_no bigint, groups_sha256 string")
        .join(
            score_links(
                alignments.select("*", *count_columns), count_links(alignments)
            ),
            "row_no",
        )
        .select(
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            "n_best",
            "count_sum",
            "groups_sha256",
        )
    )


def build_training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine positives and hard negatives from all rows of an `EMBEDDINGS` table, using every 100th id as an anchor."""
    vectors = embeddings.select(
        "vec_id", quantise("embedding").alias("vector"), "label"
    )
    return mine_hard_negatives(vectors.where(IS_ANCHOR), vectors)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the nearest neighbours by inner product for every 50th id, excluding self-matches."""
    vectors = EMBEDDINGS.load(spark, tables_dir).select(
        "vec_id", quantise("embedding").alias("vector")
    )
    return PivotTable.build(vectors).search(vectors.where(IS_QUERY), NUM_NEIGHBOURS)
