"""Train a hashed maximum-entropy language model on a corpus and score texts with it.

A text is tokenized into its words, with ASCII letters lowercased, plus one end token. The most frequent words
get dedicated `maxent` symbols. Any other word is predicted as the suffix symbol of its last two bytes, and
then, also in context, by its leaf in a class tree that grows with the vocabulary. Infrequent words with the
same suffix symbol share one leaf in proportion to their counts, so the model is a distribution over all
words. In the history features, every word keeps its own identity.

The vocabulary stays in a DataFrame. Only the frequent words, whose number is bounded by their minimum share
of all tokens, are broadcast; the others are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from hearsay.functions.columns import sql
from hearsay.llm.arrays import (
    binary_array,
    rebatch_by_size,
    list_array,
    sizes_to_offsets,
    segment_sums,
)
from hearsay.llm.corpus import materialise, workspace
from hearsay.llm.maxent import ClassTree, ModelShape, Softmax
from hearsay.llm.maxent_training import StoredWeights, fit_weights
from hearsay.llm.words import WordBatch, mix64
from hearsay.operators.skew import salted_lookup
from hearsay.runtime import get_parallelism

# A word is frequent if it makes up at least 1 / MAX_FREQUENT_WORDS of all tokens, which caps the number of such words.
MAX_FREQUENT_WORDS = 1 << 21
# Additive smoothing: added to every word's count, and used as the count of an unseen word.
SMOOTHING = 0.5
# Give each training task enough tokens to amortize the cost of sending its gradient.
TOKENS_PER_TASK = 2_500_000
_END_SYMBOL = 0


class _TokenBlock:
    """A tokenized batch of texts: word hashes (`words`), suffix symbols (`endings`) and per-text `offsets`."""

    def __init__(self, texts: pa.Array, shape: ModelShape):
        words = WordBatch(pc.ascii_lower(texts))
        last_byte = words.data[words.ends - 1]
        prev_byte = words.data[np.maximum(words.ends - 2, words.starts)]
        suffix_lookup = mix64(np.arange(1 << 16)) % np.uint64(
            _num_suffix_symbols(shape)
        )
        self.endings = np.insert(
            suffix_lookup.astype(np.int32)[prev_byte.astype(np.int64) << 8 | last_byte],
            words.offsets[1:],
            0,
        )
        self.words = np.insert(
            words.hashes.view(np.int64), words.offsets[1:], _END_SYMBOL
        )
        self.offsets = words.offsets + np.arange(len(words.offsets))

    def symbols(self, ranks: np.ndarray, shape: ModelShape) -> np.ndarray:
        """Return each token's symbol, given its rank among the frequent words (-1 if it is not frequent)."""
        word_symbols = ranks + _num_suffix_symbols(shape)
        return np.where(
            (ranks >= 0) & (word_symbols < shape.symbols), word_symbols, self.endings
        ).astype(np.uint16)

    def history(self, symbols: np.ndarray) -> np.ndarray:
        """Return each token's 32-bit feature hash, or 0 if it has a dedicated symbol.

        The features need fewer hash bits than the vocabulary does.
        """
        return (self.words.astype(np.uint32) | 1) * (symbols == self.endings)


def _num_suffix_symbols(shape: ModelShape) -> int:
    return shape.symbols // 4


def _count_words(documents: DataFrame, shape: ModelShape) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, limit=2 << 20):
            tokens = _TokenBlock(batch["text"], shape)
            codes, unique_words = pd.factorize(tokens.words)
            suffixes = np.empty(len(unique_words), np.int32)
            suffixes[codes] = tokens.endings
            yield pa.record_batch(
                {"word": unique_words, "ending": suffixes, "count": np.bincount(codes)}
            )

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "word bigint, ending int, count bigint"
    )
    return partial_counts.groupBy("word").agg(
        *sql(ending="min(ending)", count="sum(count)")
    )


def _smoothed_symbol_counts(
    suffix_stats: pd.DataFrame, frequent_words: pd.DataFrame, shape: ModelShape
) -> np.ndarray:
    """Return the smoothed count of each symbol. Every suffix symbol reserves mass for one unseen word."""
    num_suffixes = _num_suffix_symbols(shape)
    top_words = frequent_words.head(shape.symbols - num_suffixes)
    counts = np.zeros(shape.symbols)
    counts[:num_suffixes] = SMOOTHING - np.bincount(
        top_words["ending"], top_words["count"] + SMOOTHING, num_suffixes
    )
    counts[suffix_stats["ending"].to_numpy()] += (
        suffix_stats["tokens"] + SMOOTHING * suffix_stats["words"]
    ).to_numpy()
    counts[num_suffixes : num_suffixes + len(top_words)] = (
        top_words["count"] + SMOOTHING
    )
    return counts


def _build_class_tree(
    frequent_words: pd.DataFrame, symbol_counts: np.ndarray, shape: ModelShape
) -> tuple[ClassTree, np.ndarray, np.ndarray]:
    """Return the class tree, each rank's leaf index within its symbol, and each symbol's smoothed count at leaf 0.

    The last leaf index is for rank -1. Under a suffix symbol, leaf 0 holds the infrequent and unseen words.
    """
    num_word_symbols = shape.symbols - _num_suffix_symbols(shape)
    tail_words = frequent_words.iloc[num_word_symbols:]
    suffixes = tail_words["ending"].to_numpy()
    counts = tail_words["count"].to_numpy() + SMOOTHING
    leaf_indices = np.zeros(len(frequent_words) + 1, np.uint32)
    leaf_indices[num_word_symbols:-1] = (
        tail_words.groupby("ending").cumcount().to_numpy() + 1
    )
    sizes = np.bincount(suffixes, minlength=shape.symbols) + 1
    residual_counts = symbol_counts - np.bincount(suffixes, counts, shape.symbols)
    leaf_counts = np.repeat(residual_counts, sizes)
    leaf_counts[
        sizes_to_offsets(sizes)[suffixes] + leaf_indices[num_word_symbols:-1]
    ] = counts
    return (
        ClassTree.grow(sizes, leaf_counts, shape.choices),
        leaf_indices,
        residual_counts,
    )


def _encode_documents(
    documents: DataFrame, known: Broadcast, shape: ModelShape, steps: int
) -> DataFrame:
    """Encode each text as `symbols`, `words` and `places` (leaf indices), and assign it a training `step` by hash."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_counts, leaf_indices = known.value
        for batch in rebatch_by_size(batches):
            tokens = _TokenBlock(batch["text"], shape)
            ranks = frequent_counts.index.get_indexer(tokens.words)
            symbols = tokens.symbols(ranks, shape)
            columns = {
                "symbols": symbols,
                "words": tokens.history(symbols),
                "places": leaf_indices[ranks],
            }
            binary_columns = {
                name: binary_array(tokens.offsets, values)
                for name, values in columns.items()
            }
            yield pa.record_batch({**binary_columns, "step": batch["step"]})

    texts = documents.selectExpr(
        "text", f"int(pmod(xxhash64(doc_id, text), {steps})) AS step"
    )
    return texts.mapInArrow(
        encode_partition, "symbols binary, words binary, places binary, step int"
    )


@dataclass(frozen=True)
class LanguageModel:
    shape: ModelShape
    tree: ClassTree
    weights: StoredWeights
    places: np.ndarray
    masses: np.ndarray
    # Counts of the frequent words, indexed by hash in descending order of count, and a DataFrame of all other counts.
    frequent: pd.Series
    infrequent: DataFrame
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def train(
        cls, documents: DataFrame, shape: ModelShape = ModelShape(), steps: int = 8
    ) -> LanguageModel:
        """Train on every token of `documents`, in one epoch of `steps` synchronous gradient updates.

        Texts are assigned to steps by hash, so apart from rounding the model doesn't depend on partitioning
        or retries. Duplicate rows count each time, and a null text is just an end token. Empty input gives a
        model with an empty vocabulary.
        """
        if steps < 1 or not 4 <= shape.symbols <= 1 << 16:
            raise ValueError("there must be a step, and from 4 to 65536 symbols")
        if shape.choices % 2 or len(shape.features) > 16:
            raise ValueError(
                "there must be an even number of choices, and at most 16 features"
            )
        spark = documents.sparkSession
        vocabulary = materialise(_count_words(documents, shape))
        suffix_stats = (
            vocabulary.groupBy("ending")
            .agg(*sql(tokens="sum(count)", words="count(*)"))
            .toArrow()
            .to_pandas()
        )
        num_tokens = int(suffix_stats["tokens"].sum())
        vocab_size = int(suffix_stats["words"].sum())
        is_frequent = col("count") >= math.ceil(num_tokens / MAX_FREQUENT_WORDS)
        frequent_words = (
            vocabulary.where(is_frequent)
            .toArrow()
            .to_pandas()
            .sort_values(["count", "word"], ascending=False)
        )
        symbol_counts = _smoothed_symbol_counts(suffix_stats, frequent_words, shape)
        frequent_counts = frequent_words.set_index("word")["count"]

        tree, leaf_indices, residual_counts = _build_class_tree(
            frequent_words, symbol_counts, shape
        )
        num_tasks = min(
            max(math.ceil(num_tokens / steps / TOKENS_PER_TASK), 1),
            get_parallelism(spark),
        )
        with workspace(spark) as persist:
            encoded = persist(
                _encode_documents(
                    documents,
                    spark.sparkContext.broadcast((frequent_counts, leaf_indices)),
                    shape,
                    steps,
                ),
                "step",
            )
            batches = [
                encoded.where(f"step = {step}").drop("step").coalesce(num_tasks)
                for step in range(steps)
            ]
            weights = fit_weights(batches, shape, tree)
        infrequent_counts = vocabulary.where(~is_frequent).select("word", "count")
        return cls(
            shape,
            tree,
            weights,
            leaf_indices,
            residual_counts,
            frequent_counts,
            infrequent_counts,
            num_tokens,
            vocab_size,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return one row per document: `doc_id`, `n_tokens`, `n_known` and two log10 probabilities of its whole text.

        `score` comes from the full model, and `unigram_score` from the smoothed word counts alone. A null or
        empty text is just an end token. Duplicate rows and null ids are scored like any other row.
        """
        shape, weights = self.shape, self.weights
        sc = documents.sparkSession.sparkContext
        broadcast_model = sc.broadcast(
            (self.tree, self.places, self.masses, self.frequent)
        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tree, leaf_indices, residual_counts, frequent_counts = broadcast_model.value
            softmax = Softmax(shape, tree, weights.load())
            log_residuals = np.log10(np.maximum(residual_counts, SMOOTHING))
            log_counts = np.log10(np.append(frequent_counts.to_numpy(), 0) + SMOOTHING)
            for batch in rebatch_by_size(batches):
                tokens = _TokenBlock(batch["text"], shape)
                ranks = frequent_counts.index.get_indexer(tokens.words)
                symbols = tokens.symbols(ranks, shape)
                needs_lookup = ranks < 0
                context_scores = softmax.log10_chances(
                    symbols,
                    tokens.offsets,
                    tokens.history(symbols),
                    leaf_indices[ranks],
                )
                context_scores -= np.where(
                    needs_lookup, log_residuals[symbols], log_counts[ranks]
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(tokens.offsets),
                        "n_frequent": segment_sums(~needs_lookup, tokens.offsets),
                        "log_counts": np.add.reduceat(
                            log_counts[ranks], tokens.offsets[:-1]
                        ),
                        "in_context": np.add.reduceat(
                            context_scores, tokens.offsets[:-1]
                        ),
                        "pending": list_array(
                            sizes_to_offsets(needs_lookup)[tokens.offsets],
                            tokens.words[needs_lookup],
                        ),
                    }
                )

        schema = (
            "doc_id bigint, n_tokens bigint, n_frequent bigint, log_counts double, in_context double,"
            " pending array<bigint>"
        )
        scored = documents.select(col("doc_id").cast("bigint"), "text").mapInArrow(
            score_partition, schema
        )
        scored = materialise(scored.withColumn("row_id", monotonically_increasing_id()))
        # The `pending` words were scored as unseen; correct those found in the vocabulary using their counts.
        corrections = (
            salted_lookup(
                scored.selectExpr("row_id", "explode(pending) AS word"),
                self.infrequent,
                "word",
            )
            .where("count IS NOT NULL")
            .groupBy("row_id")
            .agg(*sql(n_found="count(*)", gain=f"sum(log10(count / {SMOOTHING}D + 1))"))
        )
        log_total = math.log10(
            self.train_tokens + SMOOTHING * (self.distinct_tokens + 1)
        )
        return scored.join(corrections, "row_id", "left").select(
            "doc_id",
            "n_tokens",
            *sql(
                n_known="n_frequent + coalesce(n_found, 0)",
                unigram_score=f"log_counts + coalesce(gain, 0) - n_tokens * {log_total}D",
                score="log_counts + coalesce(gain, 0) + in_context",
            ),
        )
