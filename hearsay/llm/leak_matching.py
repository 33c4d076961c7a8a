"""Executor-side seed-and-extend matching for `decontamination`: seeds, candidate passages and local alignment.

Here a word is a lowercased run of letters and digits, so punctuation and formatting don't affect matching. In
scripts that are written without spaces, each character is a word.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hearsay.llm.arrays import (
    slice_by_size,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
)
from hearsay.llm.words import WordBatch, byte_class, hash_spans

MATCH, MISMATCH, GAP = 2, -1, -1
# Number of words on each side of a common seed that are compared before alignment.
NEIGHBOURS = 8
# One match offsets two gaps, so an alignment spans at most this many words on one side per word on the other.
_MAX_STRETCH_FACTOR = 1 - MATCH // GAP
_WORD_BYTES = byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
)
# Code point ranges of Thai and Lao, Myanmar, Khmer, kana, and Han (three ranges).
_UNSPACED_SCRIPT_RANGES = [
    (0xE00, 0xEFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
]
_UNSPACED_SCRIPT_RANGES += [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]
_MAX_PAIRS_PER_CHUNK = 1 << 16
_MAX_CELLS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class LeakRules:
    seed_words: int = 3
    # A seed is rare if its corpus frequency is at most this count, or at most this fraction of the corpus's words.
    rare_count: int = 20
    rare_share: float = 1e-7
    # A common seed is a candidate only if this many of its neighbouring words also match.
    confirmations: int = 2
    # An n-gram of `least_words` words in more than this many distinct items is boilerplate, such as an instruction.
    most_sharers: int = 4
    # A passage leaks an item if it scores as high as a verbatim copy of this fraction of the item's non-boilerplate
    # words, clamped between `least_words` and `most_words`. An item with fewer than `least_words` must match in full.
    share: float = 0.5
    least_words: int = 7
    most_words: int = 13
    # For a long item, the passage must also cover this fraction or `sure_words` words, whichever is smaller.
    least_share: float = 0.2
    sure_words: int = 50

    def words_needed(self, content_word_counts: np.ndarray) -> np.ndarray:
        base_threshold = np.clip(
            self.share * content_word_counts, self.least_words, self.most_words
        )
        return np.maximum(
            base_threshold,
            np.minimum(self.least_share * content_word_counts, self.sure_words),
        )


def _first_two_bytes(code_point: int) -> int:
    return int.from_bytes(chr(code_point).encode()[:2], "big")


class NormalizedWords(WordBatch):
    """Words that are lowercased and stripped of punctuation. Code point positions are preserved."""

    def __init__(self, texts: pa.Array):
        cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pN\pM]", " ")
        super().__init__(pc.utf8_lower(cleaned), _WORD_BYTES)
        lead_positions = np.flatnonzero(self.data >= 0xE0)
        bounds = [
            bound
            for first, last in _UNSPACED_SCRIPT_RANGES
            for bound in (_first_two_bytes(first), _first_two_bytes(last) + 1)
        ]
        byte_prefixes = (
            self.data[lead_positions].astype(np.int64) << 8
            | self.data[lead_positions + 1]
        )
        if len(
            unspaced_starts := lead_positions[
                np.searchsorted(bounds, byte_prefixes, "right") % 2 == 1
            ]
        ):
            splits = np.union1d(
                unspaced_starts,
                unspaced_starts + 3 + (self.data[unspaced_starts] >= 0xF0),
            )
            splits = splits[
                _WORD_BYTES[self.data[splits - 1]] & _WORD_BYTES[self.data[splits]]
            ]
            self.starts, self.ends = np.sort(np.append(self.starts, splits)), np.sort(
                np.append(self.ends, splits)
            )
            self.hashes = hash_spans(self.data, self.starts, self.ends)
            self.offsets = np.searchsorted(self.starts, self.byte_offsets)
            self.counts = np.diff(self.offsets)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def around(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of each n-gram's neighbouring words, and a mask of those in the same text."""
        deltas = np.r_[-NEIGHBOURS:0, length : length + NEIGHBOURS]
        positions = starts[:, None] + deltas
        text_indices = self.owner_of(starts)[:, None]
        in_bounds = (self.offsets[text_indices] <= positions) & (
            positions < self.offsets[text_indices + 1]
        )
        return np.where(in_bounds, positions, 0), in_bounds

    def marks(self, positions: np.ndarray, mask: np.ndarray, filler: int) -> np.ndarray:
        """Return a one-byte fingerprint of each word where `mask` is true, and `filler` elsewhere.

        Fingerprints are at least 2, so they never collide with a `filler` of 0 or 1.
        """
        return np.where(
            mask,
            np.maximum(self.hashes[positions].astype(np.uint8), 2),
            np.uint8(filler),
        )


class BenchmarkItems:
    """A batch of benchmark items with their `shared` (boilerplate) n-grams, and an id for each distinct seed.

    A seed is an n-gram with a non-boilerplate word, or a whole item that is shorter than an n-gram. `seeds` holds
    the start position of each occurrence, ordered by seed id, and `offsets` holds where each id starts in `seeds`.
    """

    def __init__(self, block: pa.RecordBatch, rules: LeakRules):
        self.ids, self.rules = block["item_id"], rules
        words = self.words = NormalizedWords(block["text"])
        boilerplate_starts = (
            np.repeat(words.offsets[:-1], block["shared"].value_lengths())
            + block["shared"].flatten().to_numpy()
        )
        is_content = np.ones(len(words.hashes), bool)
        is_content[boilerplate_starts[:, None] + np.arange(rules.least_words)] = False
        content_word_counts = segment_sums(is_content, words.offsets)
        needs_full_match = content_word_counts < rules.least_words
        self.rewards = MATCH * (is_content | np.repeat(needs_full_match, words.counts))
        self.full_scores = segment_sums(self.rewards, words.offsets)
        self.least_scores = np.where(
            needs_full_match,
            self.full_scores,
            MATCH * rules.words_needed(content_word_counts),
        )
        self._is_telling = is_content | np.repeat(
            content_word_counts == 0, words.counts
        )

        self._lengths = [
            rules.seed_words,
            *np.intersect1d(words.counts, np.arange(1, rules.seed_words)),
        ]
        informative_cumsum = sizes_to_offsets(self._is_telling)
        seeds_by_length = []
        for length in self._lengths:
            hashes, starts = words.ngrams(length)
            is_longest = (
                np.minimum(words.counts[words.owner_of(starts)], rules.seed_words)
                == length
            )
            is_seed = is_longest & (
                informative_cumsum[starts + length] > informative_cumsum[starts]
            )
            seeds_by_length.append((hashes[is_seed], starts[is_seed]))
        hashes, starts = map(np.concatenate, zip(*seeds_by_length))
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        self.numbers = pd.Index(unique_hashes)
        self.seeds = starts[np.argsort(hashes)]
        self.offsets = sizes_to_offsets(counts)

    def hits(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the seed id and start position of each n-gram of `words` that is a seed."""
        hashes, starts = map(np.concatenate, zip(*map(words.ngrams, self._lengths)))
        seed_ids = self.numbers.get_indexer(hashes)
        return seed_ids[seed_ids >= 0], starts[seed_ids >= 0]

    def neighbours(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Like `NormalizedWords.around`, but also mask out boilerplate words."""
        positions, in_bounds = self.words.around(starts, self.rules.seed_words)
        return positions, in_bounds & self._is_telling[positions]


class SeedMatcher:
    """Joins texts to benchmark items on their seeds, given the ids of the seeds that are common in the corpus.

    A rare seed is always a candidate. A common seed is usually a stock phrase, but all seeds of a frequently leaked
    item are common too. It is therefore kept if its neighbours also match, which costs a 16-byte comparison.
    """

    def __init__(self, items: BenchmarkItems, common_seed_ids: np.ndarray):
        self.items = items
        self._is_common = np.isin(np.arange(len(items.numbers)), common_seed_ids)
        self._marks = np.zeros((len(items.seeds), 2 * NEIGHBOURS), np.uint8)
        common_indices = concat_ranges(
            items.offsets[common_seed_ids], np.diff(items.offsets)[common_seed_ids]
        )
        for chunk in np.array_split(
            common_indices, len(common_indices) // _MAX_PAIRS_PER_CHUNK + 1
        ):
            self._marks[chunk] = items.words.marks(
                *items.neighbours(items.seeds[chunk]), filler=0
            )
        min_matches = np.minimum(
            np.count_nonzero(self._marks, axis=1), items.rules.confirmations
        ).astype(np.uint8)
        # A common one- or two-word item is no evidence of a leak, so give it an unreachable threshold.
        is_short = (
            items.words.counts[items.words.owner_of(items.seeds)]
            < items.rules.seed_words
        )
        self._needed = np.where(is_short, np.uint8(255), min_matches)

    def candidates(
        self, words: NormalizedWords
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in bounded chunks, the start positions in the text and in the item of each seed hit to align."""
        seed_ids, positions = self.items.hits(words)
        is_common = self._is_common[seed_ids]
        for starts, pair_counts, seed_indices in self._joined(
            seed_ids[~is_common], positions[~is_common]
        ):
            yield np.repeat(starts, pair_counts), self.items.seeds[seed_indices]
        for starts, pair_counts, seed_indices in self._joined(
            seed_ids[is_common], positions[is_common]
        ):
            yield self._confirmed(words, starts, pair_counts, seed_indices)

    def _joined(
        self, seed_ids: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        seed_offsets = self.items.offsets[seed_ids]
        pair_counts = self.items.offsets[seed_ids + 1] - seed_offsets
        for chunk in slice_by_size(pair_counts, _MAX_PAIRS_PER_CHUNK):
            yield positions[chunk], pair_counts[chunk], concat_ranges(
                seed_offsets[chunk], pair_counts[chunk]
            )

    def _confirmed(
        self,
        words: NormalizedWords,
        starts: np.ndarray,
        pair_counts: np.ndarray,
        seed_indices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        positions, in_bounds = words.around(starts, self.items.rules.seed_words)
        fingerprint_matches = np.repeat(
            words.marks(positions, in_bounds, filler=1), pair_counts, axis=0
        ) == self._marks.take(seed_indices, axis=0)
        likely_pairs = np.flatnonzero(
            _count_true_per_row(fingerprint_matches) >= self._needed[seed_indices]
        )
        hits = np.searchsorted(sizes_to_offsets(pair_counts), likely_pairs, "right") - 1
        seed_indices = seed_indices[likely_pairs]
        item_positions, is_informative = self.items.neighbours(
            self.items.seeds[seed_indices]
        )
        hash_matches = (
            in_bounds[hits]
            & is_informative
            & (words.hashes[positions[hits]] == self.items.words.hashes[item_positions])
        )
        is_confirmed = _count_true_per_row(hash_matches) >= self._needed[seed_indices]
        return starts[hits[is_confirmed]], self.items.seeds[seed_indices[is_confirmed]]


def _count_true_per_row(flags: np.ndarray) -> np.ndarray:
    """Count the true values in each row of 16 booleans. The multiplication sums a uint64's bytes into its top byte."""
    halves = flags.view(np.uint64)
    return (halves[:, 0] + halves[:, 1]) * np.uint64(0x0101010101010101) >> np.uint64(
        56
    )


def smith_waterman(
    items: np.ndarray, passages: np.ndarray, rewards: np.ndarray | int = MATCH
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Locally align each row of `items` with that of `passages`, returning the best score and its passage start and end.

    Vectorized over all pairs, one item word at a time. Each cell packs its score in the high bits and its
    alignment's start in the low bits, so taking maxima propagates the start. A running maximum applies the gaps.
    """
    score_scale = 1 << 32
    initial_row = np.arange(passages.shape[1] + 1)
    gap_penalties = initial_row * GAP * score_scale
    row = np.tile(initial_row, (len(passages), 1))
    best = row.copy()
    for words, reward in zip(
        items.T, np.broadcast_to(rewards, items.shape).T * score_scale
    ):
        diagonal = row[:, :-1] + np.where(
            passages == words[:, None], reward[:, None], MISMATCH * score_scale
        )
        row = np.maximum(row + GAP * score_scale, initial_row)
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        np.maximum(best, row, out=best)
    ends = (best // score_scale).argmax(axis=1)
    scores, starts = np.divmod(best[np.arange(len(best)), ends], score_scale)
    return scores, starts, ends


def _rows(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, filler: int
) -> np.ndarray:
    """Stack slices of `values` as the rows of a matrix, padded with `filler`."""
    columns = np.arange(sizes.max())
    return np.where(
        columns < sizes[:, None],
        values.take(starts[:, None] + columns, mode="clip"),
        filler,
    )


def _merge_overlapping_passages(passages: list[pd.DataFrame]) -> pd.DataFrame:
    """Merge overlapping passages of the same text and item."""
    ordered = pd.concat(passages).sort_values(["item", "start"], ignore_index=True)
    prev_max_end = ordered.groupby("item")["end"].cummax().shift()
    is_new_group = (ordered["item"] != ordered["item"].shift()) | (
        ordered["start"] >= prev_max_end
    )
    return ordered.groupby(is_new_group.cumsum()).agg(
        {name: "max" if "end" in name else "min" for name in ordered}
    )


def _find_candidate_passages(
    words: NormalizedWords, matcher: SeedMatcher
) -> pd.DataFrame | None:
    """Extend each candidate seed hit to the text and item spans that an alignment through it could cover."""
    item_words, passages = matcher.items.words, []
    for text_pos, item_pos in matcher.candidates(words):
        if not len(text_pos):
            continue
        text_idx = words.owner_of(text_pos)
        item_idx = item_words.owner_of(item_pos)
        max_before = _MAX_STRETCH_FACTOR * np.minimum(
            text_pos - words.offsets[text_idx], item_pos - item_words.offsets[item_idx]
        )
        max_after = _MAX_STRETCH_FACTOR * np.minimum(
            words.offsets[text_idx + 1] - text_pos,
            item_words.offsets[item_idx + 1] - item_pos,
        )
        spans = {
            "text": text_idx,
            "item": item_idx,
            "start": np.maximum(text_pos - max_before, words.offsets[text_idx]),
            "end": np.minimum(text_pos + max_after, words.offsets[text_idx + 1]),
            "item_start": np.maximum(
                item_pos - max_before, item_words.offsets[item_idx]
            ),
            "item_end": np.minimum(
                item_pos + max_after, item_words.offsets[item_idx + 1]
            ),
        }
        passages.append(pd.DataFrame(spans))
        if sum(map(len, passages[1:])) > _MAX_PAIRS_PER_CHUNK or len(passages) > 64:
            passages = [_merge_overlapping_passages(passages)]
    return _merge_overlapping_passages(passages) if passages else None


def find_best_leaks(
    words: NormalizedWords, matcher: SeedMatcher
) -> pd.DataFrame | None:
    """Return the best alignment of each leaking (`text`, `item`) pair: its `score`, and `start` and `end` in words."""
    if (passages := _find_candidate_passages(words, matcher)) is None:
        return None
    items, results = matcher.items, []
    sizes = [
        passages[f"{prefix}end"] - passages[f"{prefix}start"]
        for prefix in ("", "item_")
    ]
    for _, size_bucket in passages.groupby(
        [np.log2(size).astype(int) for size in sizes]
    ):
        for chunk in slice_by_size(
            (size_bucket["end"] - size_bucket["start"]).to_numpy(), _MAX_CELLS_PER_CHUNK
        ):
            text_idx, item_idx, start, end, item_start, item_end = (
                size_bucket.iloc[chunk].to_numpy().T
            )
            item_slice_args = item_start, item_end - item_start, 0
            item_rows = _rows(items.words.hashes, *item_slice_args)
            rewards = _rows(items.rewards, *item_slice_args)
            score, match_start, match_end = smith_waterman(
                item_rows, _rows(words.hashes, start, end - start, 1), rewards
            )
            alignments = {
                "text": text_idx,
                "item": item_idx,
                "score": score,
                "start": start + match_start,
                "end": start + match_end,
            }
            results.append(
                pd.DataFrame(alignments)[score >= items.least_scores[item_idx]]
            )
    leaks = pd.concat(results).sort_values(["score", "start"], ascending=[False, True])
    return leaks.drop_duplicates(["text", "item"])
