"""Detect exact and edited copies of benchmark items in training text, using seed-and-extend matching.

The items' word n-grams are counted twice. Counts across items identify shared boilerplate, which is excluded
from seeding and scoring. Counts across the corpus separate rare seeds from common phrases. A hash join on the
seeds pairs passages with items, and a word-level Smith-Waterman alignment scores each pair.

The items form the build side of the join and are broadcast in blocks of bounded size, so the corpus is scanned
twice per block and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hearsay.functions.columns import sql
from hearsay.llm.arrays import rebatch_by_size, segment_sums
from hearsay.llm.corpus import (
    KEY_TYPE,
    document_key,
    to_keyed_rows,
    materialise,
    valid_utf8_text,
)
from hearsay.llm.leak_matching import (
    BenchmarkItems,
    LeakRules,
    NormalizedWords,
    SeedMatcher,
    find_best_leaks,
)
from hearsay.operators.lookups import broadcast_if_small
from hearsay.operators.skew import OrderedGroups, running_sum, salted_lookup

ITEM_BLOCK_BYTES = 8 << 20
_LEAK_SCHEMA = f"key {KEY_TYPE}, doc_id bigint, item_id bigint, score bigint, similarity double, start bigint, end bigint"


def _with_boilerplate(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Add `shared`, the start positions of n-grams found in too many items. Items with identical words count once."""

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            words = NormalizedWords(batch["text"])
            ngram_hashes, starts = words.ngrams(rules.least_words)
            item_indices = words.owner_of(starts)
            content_hashes = segment_sums(words.hashes.view(np.int64), words.offsets)
            columns = (
                ngram_hashes.view(np.int64),
                content_hashes[item_indices],
                batch["draw"].take(item_indices),
                starts - words.offsets[item_indices],
            )
            yield pa.record_batch(list(columns), ["run", "content", "draw", "place"])

    ngrams = materialise(
        items.mapInArrow(
            extract_ngrams, "run bigint, content bigint, draw bigint, place bigint"
        )
    )
    frequent_ngrams = (
        ngrams.groupBy("run")
        .agg(*sql(sharers="count(DISTINCT content)"))
        .where(f"sharers > {rules.most_sharers}")
    )
    boilerplate_positions = (
        salted_lookup(ngrams, frequent_ngrams, "run")
        .dropna()
        .groupBy("draw")
        .agg(*sql(shared="collect_list(place)"))
    )
    return items.join(boilerplate_positions, "draw", "left").withColumn(
        "shared", expr("coalesce(shared, array())")
    )


def _iter_item_blocks(
    benchmark: DataFrame, rules: LeakRules, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the deduplicated items in blocks that exceed `block_bytes` by less than one item."""
    items = benchmark.select(
        col("item_id").cast("bigint"), valid_utf8_text()
    ).distinct()
    sized_items = items.select(
        "*",
        *sql(
            bytes="octet_length(text) + 16L",
            draw="xxhash64(item_id, text)",
            everything="0",
        ),
    )
    ordered_items = OrderedGroups.materialised(
        _with_boilerplate(sized_items, rules), ["everything"], ["draw"]
    )
    cumulative_sizes = ordered_items.scan(reach=running_sum(col("bytes"))).rows
    blocks = materialise(
        cumulative_sizes.selectExpr(
            "item_id", "text", "shared", f"(reach - bytes) div {block_bytes} AS block"
        )
    )
    max_block_id = blocks.agg(F.max("block")).first()[0]
    for block_id in range(0 if max_block_id is None else max_block_id + 1):
        yield from filter(
            len,
            blocks.where(f"block = {block_id}").toArrow().combine_chunks().to_batches(),
        )


def _find_common_seeds(
    texts: DataFrame, block_broadcast: Broadcast, rules: LeakRules
) -> np.ndarray:
    """Return the ids of the block's seeds that are common in the corpus. Internally, id -1 holds the total word count."""

    def count_seed_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = BenchmarkItems(block_broadcast.value, rules)
        counts = np.zeros(len(items.numbers) + 1, np.int64)
        for batch in rebatch_by_size(batches):
            words = NormalizedWords(batch["text"])
            np.add.at(counts, items.hits(words)[0] + 1, 1)
            counts[0] += len(words.hashes)
        yield pa.record_batch(
            {"seed": np.flatnonzero(counts) - 1, "hits": counts[counts > 0]}
        )

    seed_counts = (
        texts.select("text")
        .mapInArrow(count_seed_hits, "seed bigint, hits bigint")
        .groupBy("seed")
        .sum("hits")
    )
    seeds, hits = (column.to_numpy() for column in seed_counts.toArrow().columns)
    return seeds[
        (seeds >= 0)
        & (hits > max(rules.rare_count, rules.rare_share * hits[seeds < 0].sum()))
    ]


def _find_leaks_in_block(
    texts: DataFrame, block: pa.RecordBatch, rules: LeakRules
) -> DataFrame:
    block_broadcast = texts.sparkSession.sparkContext.broadcast(block)
    common_seeds_broadcast = texts.sparkSession.sparkContext.broadcast(
        _find_common_seeds(texts, block_broadcast, rules)
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = BenchmarkItems(block_broadcast.value, rules)
        matcher = SeedMatcher(items, common_seeds_broadcast.value)
        for batch in rebatch_by_size(batches):
            words = NormalizedWords(batch["text"])
            if (matches := find_best_leaks(words, matcher)) is None:
                continue
            text_indices, item_indices, scores, starts, ends = (
                matches.to_numpy().T.copy()
            )
            char_offsets = words.characters_before()
            text_starts = char_offsets[words.byte_offsets[text_indices]]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(text_indices),
                    "doc_id": batch["doc_id"].take(text_indices),
                    "item_id": items.ids.take(item_indices),
                    "score": scores,
                    "similarity": scores / items.full_scores[item_indices],
                    "start": char_offsets[words.starts[starts]] - text_starts,
                    "end": char_offsets[words.ends[ends - 1]] - text_starts,
                }
            )

    leaks = materialise(texts.mapInArrow(align_batches, _LEAK_SCHEMA))
    block_broadcast.unpersist()
    common_seeds_broadcast.unpersist()
    return leaks


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and leaked benchmark item (`item_id`, `text`), with their best alignment.

    `similarity` is `score` divided by the score of a verbatim copy. `start` and `end` are code point offsets in
    the document; ties go to the earliest passage. Texts and items are never truncated, and runtime is quadratic
    in item length. Null and empty texts match nothing, and an item of one or two words matches only if it is rare
    in the corpus. All other verbatim copies are always found; edited copies are found if they retain a rare or
    confirmed seed. Items are deduplicated, duplicate documents each produce their own rows, and null ids are
    preserved. The result is empty if either input is empty.
    """
    texts = documents.select(
        document_key().alias("key"), col("doc_id").cast("bigint"), valid_utf8_text()
    )
    leaks = documents.sparkSession.createDataFrame([], _LEAK_SCHEMA).limit(0)
    for block in _iter_item_blocks(benchmark, rules, block_bytes):
        leaks = leaks.union(_find_leaks_in_block(texts, block, rules))
    return leaks


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document with a `contaminated` flag, leaked item count and best match from `find_leaks`.

    Ties are broken by the smallest `item_id`. Clean documents have a similarity of 0 and a null item and span.
    """
    best_match_expr = (
        "min(struct(-similarity AS rank, item_id, similarity, start, end))"
    )
    leaks = find_leaks(documents, benchmark, rules).distinct()
    leak_summary = leaks.groupBy("key").agg(
        *sql(n_items="count(*)", closest=best_match_expr)
    )
    return (
        documents.select("doc_id", document_key().alias("key"))
        .join(leak_summary, "key", "left")
        .select(
            "doc_id",
            *sql(
                contaminated="n_items IS NOT NULL",
                n_items="coalesce(n_items, 0)",
                similarity="coalesce(closest.similarity, 0)",
                item_id="closest.item_id",
                span_start="closest.start",
                span_end="closest.end",
            ),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop documents matched by `find_leaks` and return the remaining rows unchanged."""
    leaks = find_leaks(documents, benchmark, rules).select("key")
    contaminated_keys = broadcast_if_small(leaks.distinct(), leaks.count())
    return (
        to_keyed_rows(documents)
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )
