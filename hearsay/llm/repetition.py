"""Quality filters based on the fraction of a text covered by its own duplicate n-grams and lines.

Rolling hashes are extended one word at a time. A repeated n-gram must have a repeated prefix, so each length
only sorts the n-grams that repeated at the previous length. Documents are evaluated independently, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from hearsay.llm.arrays import rebatch_by_size, sizes_to_offsets
from hearsay.llm.words import (
    ROLLING_HASH_MULTIPLIER,
    WordBatch,
    byte_class,
    hash_spans,
    mix64,
)

SYMBOLS = byte_class(b"#*$%&|<>")
REPEAT_WINDOW = 3
_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds a text must meet to pass the filter. The defaults follow Rae et al. (2021), table A1."""

    min_words: int = 50
    # Maximum percentage of words covered by any occurrence of a repeated three-word window.
    repeat_percent: int = 50
    # The limits below only apply once this many characters are repeated, so a header repeated as a footer passes.
    min_repeated_chars: int = 200
    # Maximum fraction of non-blank lines, and of word characters, in lines that duplicate an earlier line.
    lines: float = 0.30
    line_chars: float = 0.20
    # Maximum fraction of word characters in repeat occurrences of the highest-coverage n-gram, keyed by n.
    top_ngrams: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.20, 3: 0.18, 4: 0.16}
    )
    # Maximum fraction of word characters in n-grams that duplicate an earlier n-gram, keyed by n.
    ngrams: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )

    def limits(self) -> dict[str, float]:
        """Return the upper limit for each share metric, keyed by column name."""
        return {
            "dup_line_share": self.lines,
            "dup_line_char_share": self.line_chars,
            **{f"top_{n}gram_share": limit for n, limit in self.top_ngrams.items()},
            **{f"dup_{n}gram_share": limit for n, limit in self.ngrams.items()},
        }


class _BlockMetrics:
    """Compute repetition metrics for a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.words = WordBatch(texts)
        char_offsets = self.words.characters_before()
        self.chars_before_word = sizes_to_offsets(
            char_offsets[self.words.ends] - char_offsets[self.words.starts]
        )
        self.word_chars = np.diff(self.chars_before_word[self.words.offsets])

    def per_text(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(self.word_chars)).astype(np.int64)

    def share(self, char_counts: np.ndarray) -> np.ndarray:
        return char_counts / np.maximum(self.word_chars, 1)

    def size_measures(self) -> dict[str, np.ndarray]:
        symbol_positions = np.flatnonzero(SYMBOLS.take(self.words.data))
        n_symbols = np.diff(np.searchsorted(symbol_positions, self.words.byte_offsets))
        return {
            "n_words": self.words.counts,
            "word_chars": self.word_chars,
            "n_symbols": n_symbols,
        }

    def line_measures(self) -> dict[str, np.ndarray]:
        words = self.words
        line_offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
        first_words = np.searchsorted(words.starts, line_offsets)
        nonblank_lines = np.flatnonzero(np.diff(first_words))
        text_indices = (
            np.searchsorted(words.byte_offsets, line_offsets[nonblank_lines], "right")
            - 1
        )
        hashes = hash_spans(
            words.data,
            line_offsets[nonblank_lines],
            line_offsets[nonblank_lines + 1] - 1,
        ) + mix64(text_indices)
        is_duplicate = np.ones(len(nonblank_lines), bool)
        is_duplicate[np.unique(hashes, return_index=True)[1]] = False
        line_chars = np.diff(self.chars_before_word[first_words])[nonblank_lines]
        n_dup_lines = self.per_text(text_indices[is_duplicate])
        return {
            "n_dup_lines": n_dup_lines,
            "dup_line_share": n_dup_lines / np.maximum(self.per_text(text_indices), 1),
            "dup_line_char_share": self.share(
                self.per_text(text_indices[is_duplicate], line_chars[is_duplicate])
            ),
        }

    def ngram_measures(self, thresholds: RepetitionThresholds) -> dict[str, np.ndarray]:
        words = self.words
        text_indices = self.words.owners()
        metrics = {}
        text_ends = np.repeat(words.offsets[1:], words.counts)
        starts = np.arange(len(text_indices))
        rolling_hashes = mix64(words.hashes + text_indices.view(np.uint64))
        for n in range(
            2, max(REPEAT_WINDOW, *thresholds.top_ngrams, *thresholds.ngrams, 0) + 1
        ):
            in_bounds = starts + n <= text_ends[starts]
            starts = starts[in_bounds]
            rolling_hashes = (
                rolling_hashes[in_bounds] * ROLLING_HASH_MULTIPLIER
                + words.hashes[starts + n - 1]
            )
            _, ngram_ids, counts = np.unique(
                rolling_hashes, return_inverse=True, return_counts=True
            )
            is_repeated = counts[ngram_ids] > 1
            starts = starts[is_repeated]
            rolling_hashes = rolling_hashes[is_repeated]

            if n == REPEAT_WINDOW:
                metrics["n_repeat_words"] = self.per_text(
                    text_indices[starts], _non_overlapping_ends(starts, n) - starts
                )
            _, first_occurrences, ngram_ids = np.unique(
                rolling_hashes, return_index=True, return_inverse=True
            )
            dup_starts = np.delete(starts, first_occurrences)
            ngram_ids = np.delete(ngram_ids, first_occurrences)
            if n in thresholds.ngrams:
                dup_chars = self.per_text(
                    text_indices[dup_starts], self._own_chars(dup_starts, n)
                )
                metrics[f"dup_{n}gram_share"] = self.share(dup_chars)
            if n in thresholds.top_ngrams:
                order = np.argsort(ngram_ids, kind="stable")
                coverage = np.bincount(
                    ngram_ids[order],
                    self._own_chars(dup_starts[order], n, ngram_ids[order]),
                )
                max_coverage = np.zeros(len(self.word_chars))
                np.maximum.at(
                    max_coverage, text_indices[starts[first_occurrences]], coverage
                )
                metrics[f"top_{n}gram_share"] = self.share(max_coverage)
        return metrics

    def _own_chars(
        self, starts: np.ndarray, length: int, group_ids: np.ndarray | None = None
    ) -> np.ndarray:
        return (
            self.chars_before_word[_non_overlapping_ends(starts, length, group_ids)]
            - self.chars_before_word[starts]
        )


def _non_overlapping_ends(
    starts: np.ndarray, length: int, group_ids: np.ndarray | None = None
) -> np.ndarray:
    """Return each window's end, clipped to the start of the next window in its group to avoid double counting."""
    ends = starts + length
    overlaps = starts[1:] < ends[:-1]
    if group_ids is not None:
        overlaps &= group_ids[1:] == group_ids[:-1]
    ends[:-1][overlaps] = starts[1:][overlaps]
    return ends


def repetition_metrics(
    text: Column | str, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> Column:
    """Return a struct column with the count and share metrics for `text`, plus the `base_failed` and `kept` flags."""
    limits = thresholds.limits()
    field_types = {
        **dict.fromkeys(_COUNT_FIELDS, "bigint"),
        **dict.fromkeys(("base_failed", "kept"), "boolean"),
        **dict.fromkeys(limits, "double"),
    }

    def evaluate_block(block: _BlockMetrics) -> pa.StructArray:
        metrics = (
            block.size_measures()
            | block.line_measures()
            | block.ngram_measures(thresholds)
        )
        too_short = metrics["n_words"] < thresholds.min_words
        metrics["base_failed"] = too_short | (
            100 * metrics["n_repeat_words"]
            > thresholds.repeat_percent * metrics["n_words"]
        )
        repeated_chars = (
            np.max(
                [metrics[name] for name in limits if name != "dup_line_share"], axis=0
            )
            * block.word_chars
        )
        within_limits = np.all(
            [metrics[name] <= limits[name] for name in limits], axis=0
        )
        metrics["kept"] = ~metrics["base_failed"] & (
            within_limits | (repeated_chars.round() < thresholds.min_repeated_chars)
        )
        return pa.StructArray.from_arrays(
            [metrics[name] for name in field_types], list(field_types)
        )

    @arrow_udf(", ".join(map(" ".join, field_types.items())))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_size([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [evaluate_block(_BlockMetrics(batch["text"])) for batch in batches]
        )

    return compute_metrics(text)


def evaluate_repetition(
    documents: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Return one row per document with its `doc_id` and the fields of `repetition_metrics`.

    `base_failed` flags texts that are too short or consist mostly of repeated three-word windows. Any other
    text is `kept` if it has fewer than `min_repeated_chars` repeated characters or every share is at or below
    its limit. Null and empty texts score 0 on all metrics and fail. Duplicate rows and rows with null ids are
    evaluated normally. Texts are never truncated, so memory use is proportional to text length.
    """
    return documents.select(
        "doc_id", repetition_metrics("text", thresholds).alias("found")
    ).select("doc_id", "found.*")


def drop_repetitive(
    documents: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Return the rows that `evaluate_repetition` marks as `kept`, with their columns unchanged."""
    return documents.where(repetition_metrics("text", thresholds)["kept"])
