"""Align two tokenizations of the same texts for cross-tokenizer distillation and vocabulary transfer.

A shared boundary is a byte offset at which both an A token and a B token end. Alignment uses divide and
conquer: binary search finds a shared boundary near the middle of an interval, and both halves are split
recursively. An interval with no shared boundary inside it becomes a group, in which every A token is linked
to every B token. Link counts over a corpus identify the best matching B token for each A token.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id
from pyspark.sql.types import StructType

from hearsay.functions.columns import sql
from hearsay.llm.arrays import (
    binary_array,
    rebatch_by_size,
    slice_by_size,
    flatten_values,
    list_array,
    sizes_to_offsets,
    concat_ranges,
)
from hearsay.llm.corpus import materialise
from hearsay.llm.vocabularies import (
    BYTE_LEVEL_FILE,
    SENTENCE_PIECE_FILE,
    Vocabulary,
    VocabularyFile,
)
from hearsay.operators.skew import salted_lookup
from hearsay.runtime import with_session_conf

# A text's token ids and tokens per group for each tokenizer, stored as little-endian 32-bit integers.
ALIGNMENT_COLUMNS = ("a_ids", "b_ids", "a_sizes", "b_sizes")
# An id pair is frequent if it has at least 1/N of the total count, so at most N pairs are frequent.
MAX_FREQUENT_PAIRS = 1 << 21
# An id pair is bit-packed into one integer, with the text's index within its block in the high bits.
_ID_BITS = 20
_MAX_ID = (1 << _ID_BITS) - 1
_MAX_PAIR = (1 << 2 * _ID_BITS) - 1
_MAX_BLOCK_TEXT_BYTES = 2 << 20
_MAX_BLOCK_TOKENS = 1 << 18
_LINKS_AT_ONCE = 1 << 20
# An alignment is five times the size of its text, so make Spark buffer fewer rows than usual.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "parquet.block.size": str(16 << 20),
    "parquet.enable.dictionary": "false",
}


def _find_middle_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token indices of the shared boundary nearest the middle of each A range, or -1 if none."""
    a_splits, b_splits = np.full((2, len(first)), -1)
    middle = (first + last - 1) // 2
    active = np.flatnonzero(first < last)
    num_probed = 0
    while len(active):
        # Probe outwards from the middle (0, +1, -1, ...), doubling the number of probes in each iteration.
        attempts = np.arange(num_probed, 2 * num_probed + 1)
        deltas = np.where(attempts % 2, (attempts + 1) // 2, -(attempts // 2))
        probes = np.clip(
            middle[active, None] + deltas, first[active, None], last[active, None] - 1
        )
        ends = a_ends[probes]
        b_candidates = np.searchsorted(b_ends, ends)
        is_shared = b_ends[b_candidates] == ends
        found = is_shared.any(axis=1)
        closest = is_shared[found].argmax(axis=1)
        resolved = active[found]
        a_splits[resolved], b_splits[resolved] = (
            probes[found, closest],
            b_candidates[found, closest],
        )
        active = active[~found]
        num_probed = 2 * num_probed + 1
        active = active[last[active] - first[active] > num_probed]
    return a_splits, b_splits


def split_at_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, a_offsets: np.ndarray, b_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute group offsets into the A and B tokens from the tokens' end bytes and the per-text offsets.

    All intervals at the same recursion depth are split in one vectorized step. Each interval also tracks
    the range of A token ends not yet probed, so a range with no shared boundary is never searched twice.
    """
    a_stops = [a_offsets[:1]]
    b_stops = [b_offsets[:1]]
    intervals = (
        a_offsets[:-1],
        a_offsets[1:] - 1,
        a_offsets[1:],
        b_offsets[:-1],
        b_offsets[1:],
    )
    while len(intervals[0]):
        first, last, a_stop, b_start, b_stop = intervals
        a_split, b_split = _find_middle_shared_boundaries(
            a_ends, b_ends, first, np.where(b_stop - b_start > 1, last, first)
        )
        leaves, to_split = np.flatnonzero(a_split < 0), np.flatnonzero(a_split >= 0)
        a_stops.append(a_stop[leaves])
        b_stops.append(b_stop[leaves])

        first, last, a_stop, b_start, b_stop, a_split, b_split = (
            arr[to_split] for arr in (*intervals, a_split, b_split)
        )
        mirrored = 2 * ((first + last - 1) // 2) - a_split
        left = (
            first,
            np.minimum(a_split, mirrored + 1),
            a_split + 1,
            b_start,
            b_split + 1,
        )
        right = np.maximum(a_split + 1, mirrored), last, a_stop, b_split + 1, b_stop
        intervals = [np.column_stack(halves).ravel() for halves in zip(left, right)]
    return np.sort(np.concatenate(a_stops)), np.sort(np.concatenate(b_stops))


@dataclass(frozen=True)
class _TokenizedTexts:
    """Token ids and byte `lengths` for a batch of texts, with each text's token count and whether it round-trips."""

    ids: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray
    is_faithful: np.ndarray

    @classmethod
    def of(cls, prefixed_texts: pa.Array, vocabulary: Vocabulary) -> _TokenizedTexts:
        ids, offsets = vocabulary.encode(prefixed_texts)
        data, starts = flatten_values(vocabulary.spellings.take(ids))
        round_trips = pc.equal(
            binary_array(starts[offsets], data), prefixed_texts.cast(pa.binary())
        )
        return cls(
            ids.astype(np.int32),
            np.diff(starts),
            np.diff(offsets),
            round_trips.to_numpy(zero_copy_only=False),
        )

    def of_texts(
        self, text_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids, token end bytes and per-text offsets of the texts selected by `text_mask`."""
        token_mask = np.repeat(text_mask, self.counts)
        return (
            self.ids[token_mask],
            np.cumsum(self.lengths[token_mask]),
            sizes_to_offsets(self.counts[text_mask]),
        )


def align_texts(
    texts: pa.Array, a_vocab: Vocabulary, b_vocab: Vocabulary
) -> dict[str, pa.BinaryArray]:
    """Compute the `ALIGNMENT_COLUMNS` for a block of texts."""
    non_empty = np.flatnonzero(pc.binary_length(texts).fill_null(0).to_numpy())
    prefixed_texts = pc.binary_replace_slice(texts.take(non_empty), 0, 0, " ")
    a_tokens = _TokenizedTexts.of(prefixed_texts, a_vocab)
    b_tokens = _TokenizedTexts.of(prefixed_texts, b_vocab)
    is_aligned = a_tokens.is_faithful & b_tokens.is_faithful
    a_ids, a_ends, a_offsets = a_tokens.of_texts(is_aligned)
    b_ids, b_ends, b_offsets = b_tokens.of_texts(is_aligned)
    a_groups, b_groups = split_at_shared_boundaries(
        a_ends, b_ends, a_offsets, b_offsets
    )

    aligned_offsets = np.searchsorted(non_empty[is_aligned], np.arange(len(texts) + 1))
    group_offsets = np.searchsorted(a_groups, a_offsets[aligned_offsets])
    return {
        "a_ids": binary_array(a_offsets[aligned_offsets], a_ids),
        "b_ids": binary_array(b_offsets[aligned_offsets], b_ids),
        "a_sizes": binary_array(group_offsets, np.diff(a_groups).astype(np.int32)),
        "b_sizes": binary_array(group_offsets, np.diff(b_groups).astype(np.int32)),
    }


def with_small_batches(rows: DataFrame) -> DataFrame:
    """Return `rows` configured with smaller Arrow and Parquet batches, for jobs that produce or read alignments."""
    return with_session_conf(rows, _SMALL_BATCH_CONF)


def align_tokens(
    documents: DataFrame, a_path: str | None = None, b_path: str | None = None
) -> DataFrame:
    """Return one row per document with its `doc_id` and the `ALIGNMENT_COLUMNS` of its space-prefixed text.

    The paths point to tokenizer files with up to 2^20 ids; by default A is the byte-level BPE and B the
    SentencePiece model in `TOKENIZER_DIR`. Texts are never truncated. A text gets empty values if it is null,
    empty or invalid UTF-8, or does not round-trip byte for byte through both tokenizers. Null ids and duplicate
    rows get no special handling, and empty input gives empty output. No shuffle is needed.
    """
    vocab_files = VocabularyFile.read(a_path, BYTE_LEVEL_FILE), VocabularyFile.read(
        b_path, SENTENCE_PIECE_FILE
    )
    broadcast_files = documents.sparkSession.sparkContext.broadcast(vocab_files)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_vocab, b_vocab = (file.load() for file in broadcast_files.value)
        if max(len(a_vocab.spellings), len(b_vocab.spellings)) > _MAX_ID + 1:
            raise ValueError(f"a vocabulary has ids above {_MAX_ID}")
        for block in rebatch_by_size(batches, limit=_MAX_BLOCK_TEXT_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    **align_texts(block["text"], a_vocab, b_vocab),
                }
            )

    texts_df = with_small_batches(documents).select(
        *sql(doc_id="bigint(doc_id)", text="try_validate_utf8(text)")
    )
    return texts_df.mapInArrow(
        align_partition,
        ", ".join(["doc_id bigint", *(f"{name} binary" for name in ALIGNMENT_COLUMNS)]),
    )


def iter_alignment_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Slice batches of alignments into blocks with a bounded token count, without splitting any text."""
    for batch in batches:
        for row_slice in slice_by_size(
            np.diff(flatten_values(batch["a_ids"], np.int32)[1]) + 1, _MAX_BLOCK_TOKENS
        ):
            yield batch[row_slice]


def unpack_alignments(block: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the flattened integer values and per-text offsets of each of the `ALIGNMENT_COLUMNS`."""
    return [flatten_values(block[name], np.int32) for name in ALIGNMENT_COLUMNS]


def _count_group_tokens(
    ids: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the group index, token id and count of each distinct (group, id) pair on one side of an alignment."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    packed_keys, counts = np.unique(groups << _ID_BITS | ids, return_counts=True)
    return packed_keys >> _ID_BITS, packed_keys & _MAX_ID, counts


def _links(
    block: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield text indices, packed id pairs and per-group link counts in bounded chunks, ordered by text.

    A run of one repeated character may contain no shared boundary at all. Duplicate ids within a group are
    aggregated first, so the cost of such a run is linear rather than quadratic in its length.
    """
    (a_ids, _), (b_ids, _), (a_sizes, group_offsets), (b_sizes, _) = unpack_alignments(
        block
    )
    a_groups, a_ids, a_counts = _count_group_tokens(a_ids, a_sizes)
    b_groups, b_ids, b_counts = _count_group_tokens(b_ids, b_sizes)
    text_indices = np.repeat(np.arange(len(block)), np.diff(group_offsets))[a_groups]
    b_offsets = sizes_to_offsets(np.bincount(b_groups))
    fanout = np.diff(b_offsets)[a_groups]
    for chunk in slice_by_size(fanout, _LINKS_AT_ONCE):
        left = np.repeat(np.arange(chunk.start, chunk.stop), fanout[chunk])
        right = concat_ranges(b_offsets[a_groups[chunk]], fanout[chunk])
        yield text_indices[left], a_ids[left] << _ID_BITS | b_ids[right], a_counts[
            left
        ] * b_counts[right]


def count_links(alignments_df: DataFrame) -> DataFrame:
    """Count the `documents` in which each (`a_id`, `b_id`) pair is linked.

    `is_best` marks the pair with the highest count for each `a_id`, including all ties. Duplicate rows count
    as separate documents.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_alignment_blocks(batches):
            unique_keys = np.empty(0, np.int64)
            for text_indices, pairs, _ in _links(block):
                unique_keys = np.sort(
                    np.concatenate([unique_keys, text_indices << 2 * _ID_BITS | pairs])
                )
                unique_keys = unique_keys[np.diff(unique_keys, prepend=-1) > 0]
            yield pa.record_batch(
                list(np.unique(unique_keys & _MAX_PAIR, return_counts=True)),
                ["pair", "documents"],
            )

    return (
        with_small_batches(alignments_df.select(*ALIGNMENT_COLUMNS))
        .mapInArrow(count_partition, "pair bigint, documents bigint")
        .groupBy(
            *sql(
                a_id=f"int(shiftright(pair, {_ID_BITS}))", b_id=f"int(pair & {_MAX_ID})"
            )
        )
        .agg(*sql(documents="sum(documents)"))
        # Skew is bounded: a window partition has at most one row per B id, however frequent its A token is.
        .withColumn(
            "is_best", expr("documents = max(documents) OVER (PARTITION BY a_id)")
        )
    )


def _score_block(
    block: pa.RecordBatch, frequent_pairs: pd.DataFrame
) -> dict[str, np.ndarray | pa.Array]:
    """Sum each text's link scores for `frequent_pairs`, and return the unmatched links as `pending`."""
    sums = {
        name: np.zeros(len(block), np.int64)
        for name in ("n_links", "n_best", "count_sum")
    }
    pending = [np.empty((3, 0), np.int64)]
    for text_indices, pairs, counts in _links(block):
        positions = frequent_pairs.index.get_indexer(pairs)
        matched = np.flatnonzero(positions >= 0)
        unmatched = np.flatnonzero(positions < 0)
        np.add.at(sums["n_links"], text_indices, counts)
        for name, column in (("n_best", "is_best"), ("count_sum", "documents")):
            np.add.at(
                sums[name],
                text_indices[matched],
                counts[matched] * frequent_pairs[column].to_numpy()[positions[matched]],
            )
        pending.append(
            np.stack([text_indices[unmatched], pairs[unmatched], counts[unmatched]])
        )
    text_indices, pairs, counts = np.concatenate(pending, axis=1)
    links = pa.StructArray.from_arrays([pairs, counts], ["pair", "times"])
    return {
        **sums,
        "pending": list_array(
            np.searchsorted(text_indices, np.arange(len(block) + 1)), links
        ),
    }


def score_links(alignments_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Score how common each document's links are, using `count_links` output from this or another corpus.

    Replaces the `ALIGNMENT_COLUMNS` with `n_links`, `n_best` (links whose pair `is_best`) and `count_sum` (the
    sum of each link's `documents`). A pair missing from `counts_df` contributes only to `n_links`, and a text
    with no tokens gets zeros. Only frequent pairs are broadcast; the rest are looked up with a salted join.
    """
    counts_df = counts_df.selectExpr(
        f"shiftleft(bigint(a_id), {_ID_BITS}) | b_id AS pair", "documents", "is_best"
    )
    counts_df = materialise(counts_df)
    total = counts_df.agg(F.sum("documents")).first()[0] or 0
    is_frequent = col("documents") >= math.ceil(total / MAX_FREQUENT_PAIRS)
    broadcast_pairs = counts_df.sparkSession.sparkContext.broadcast(
        counts_df.where(is_frequent).toArrow()
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_pairs = broadcast_pairs.value.to_pandas().set_index("pair")
        for block in iter_alignment_blocks(batches):
            yield pa.record_batch(
                {"row": block["row"], **_score_block(block, frequent_pairs)}
            )

    input_df = alignments_df.select(
        expr(f"struct(* EXCEPT ({', '.join(ALIGNMENT_COLUMNS)})) AS row"),
        *ALIGNMENT_COLUMNS,
    )
    scores_ddl = "n_links bigint, n_best bigint, count_sum bigint, pending array<struct<pair: bigint, times: bigint>>"
    scored_df = with_small_batches(input_df).mapInArrow(
        score_partition,
        StructType([input_df.schema["row"], *StructType.fromDDL(scores_ddl)]),
    )
    scored_df = materialise(
        scored_df.withColumn("row_id", monotonically_increasing_id())
    )
    rare_scores_df = (
        salted_lookup(
            scored_df.selectExpr("row_id", "inline(pending)"),
            counts_df.where(~is_frequent),
            "pair",
        )
        .groupBy("row_id")
        .agg(
            *sql(
                more_best="sum(times) FILTER (WHERE is_best)",
                more_counts="sum(times * documents)",
            )
        )
    )
    total_cols = sql(
        n_best="n_best + coalesce(more_best, 0)",
        count_sum="count_sum + coalesce(more_counts, 0)",
    )
    return scored_df.join(rare_scores_df, "row_id", "left").select(
        "row.*", "n_links", *total_cols
    )
