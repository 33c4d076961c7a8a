"""Batched numerical routines for a hashed maximum-entropy model with a class-factored softmax.

A token is predicted hierarchically: first its class, then its subclass, and so on down to the token itself
(Goodman 2001), each with a softmax over a few choices. Every n-gram or skip-gram feature of the history is
hashed, together with the current class, to one row of the weight table (Mikolov et al. 2011). A prediction
therefore reads only a few rows, and the table size is independent of the corpus. The softmax reweights the
tokens' overall frequencies, so zero weights give the unigram model.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from hearsay.llm.arrays import sizes_to_offsets, concat_ranges
from hearsay.llm.words import ROLLING_HASH_MULTIPLIER, mix64

# Predictions are computed in batches that fit in the CPU cache, and counted in larger chunks.
_BATCH_DECISIONS = 2048
_TOKENS_PER_CHUNK = 1 << 14
_CELLS_PER_SWEEP = 1 << 21
# Flush 32-bit sums to 64-bit accumulators after this many decisions, before rounding error becomes significant.
_SINGLE_PRECISION_DECISIONS = 1 << 21


@dataclass(frozen=True)
class ModelShape:
    # Each feature lists the distances back to its context tokens: a bigram, a trigram and two skip-grams.
    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    choices: int = 16
    levels: int = 3
    table_bits: int = 18

    @property
    def symbols(self) -> int:
        return self.choices**self.levels

    @property
    def distances(self) -> set[int]:
        return {distance for feature in self.features for distance in feature}

    def table(self) -> np.ndarray:
        return np.zeros((1 << self.table_bits, self.choices), np.float32)


@dataclass(frozen=True)
class ClassTree:
    """Huffman trees of classes: one over all symbols, plus a subtree for each symbol that represents several words.

    Frequent tokens therefore need the fewest decisions. A cell is the flat index `class * choices + choice`.
    """

    # For each class: the prior probability of each choice, and the parent cell (-1 for the root).
    priors: np.ndarray
    class_cells: np.ndarray
    # The cell of each leaf, ordered by symbol and index within the symbol, and the offset of each symbol's first leaf.
    leaf_cells: np.ndarray
    first_leaves: np.ndarray

    @classmethod
    def grow(
        cls, leaf_counts: np.ndarray, masses: np.ndarray, choices: int
    ) -> ClassTree:
        """Build the tree from each symbol's leaf count and the leaf masses, ordered by symbol and index within it."""
        cells = [-1] * len(masses)
        priors = []
        first_leaves = sizes_to_offsets(leaf_counts)

        def merge_nodes(nodes: list[tuple[float, int]]) -> tuple[float, int]:
            heapq.heapify(nodes)
            while len(nodes) > 1:
                children = [
                    heapq.heappop(nodes)
                    for _ in range((len(nodes) - 2) % (choices - 1) + 2)
                ]
                total = sum(mass for mass, _ in children)
                for cell, (_, child) in enumerate(children, len(priors)):
                    cells[child] = cell
                priors.extend(
                    [mass / (total or 1) for mass, _ in children]
                    + [0] * (choices - len(children))
                )
                heapq.heappush(nodes, (total, len(cells)))
                cells.append(-1)
            return nodes[0]

        merge_nodes(
            [
                merge_nodes([*zip(masses[start:end].tolist(), range(start, end))])
                for start, end in pairwise(first_leaves)
            ]
        )
        leaf_cells, class_cells = np.split(np.array(cells, np.int32), [len(masses)])
        return cls(
            np.array(priors, np.float32).reshape(-1, choices),
            class_cells,
            leaf_cells,
            first_leaves,
        )

    def paths(
        self, symbols: np.ndarray, places: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the input index, class and choice for each decision on the paths to the given leaves."""
        choices, steps = self.priors.shape[1], []
        active_indices = np.arange(len(symbols))
        cells = self.leaf_cells.take(self.first_leaves.take(symbols) + places)
        while len(active_indices):
            steps.append((active_indices, cells))
            cells = self.class_cells.take(cells // choices)
            below_root = np.flatnonzero(cells >= 0)
            active_indices = active_indices.take(below_root)
            cells = cells.take(below_root)
        input_indices, cells = map(np.concatenate, zip(*steps))
        classes = cells.astype(np.int64) // choices
        return input_indices, classes, cells - classes * choices


class FeatureCounts:
    """Observed and expected counts for each weight.

    Expected counts are accumulated two choices at a time, as the real and imaginary parts of a complex number.
    Each pair has its own table, which is small enough to fit in the CPU cache.
    """

    def __init__(self, shape: ModelShape):
        self.observed = np.zeros((1 << shape.table_bits, shape.choices), np.int64)
        self._settled = np.zeros(
            (shape.choices // 2, len(self.observed)), np.complex128
        )
        self._recent = np.zeros(self._settled.shape, np.complex64)
        self._recent_decisions = 0

    def observe(self, cells: np.ndarray) -> None:
        """Increment the observed counts. Sorting the cells applies the updates in one sequential pass over the table."""
        np.add.at(self.observed.ravel(), np.sort(cells), 1)

    def expect(self, rows: np.ndarray, paired_probs: np.ndarray) -> None:
        for table, probs in zip(self._recent, paired_probs):
            for feature_rows in rows:
                np.add.at(table, feature_rows, probs)
        self._recent_decisions += rows.shape[1]
        if self._recent_decisions > _SINGLE_PRECISION_DECISIONS:
            self._settled += self._recent
            self._recent[:], self._recent_decisions = 0, 0

    def expected(self) -> np.ndarray:
        return np.ascontiguousarray((self._settled + self._recent).T).view(np.float64)


class Softmax:
    """Computes model predictions for concatenated symbol sequences delimited by `offsets`.

    When a symbol represents several words, `places` holds each token's leaf index in that symbol's subtree of
    `tree`, and `word_hashes` holds its hash. Each feature is then computed twice: once from the words and once
    from the symbols, which generalise to rare words. A word with its own symbol has hash 0, and a feature made
    up only of such words is computed once.
    """

    def __init__(self, shape: ModelShape, tree: ClassTree, weights: np.ndarray):
        self.shape = shape
        self.tree = tree
        self.weights = weights

    def _feature_rows(self, tokens: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the root class's weight row for each feature and token. Other classes follow it in the table."""
        history = {
            lag: _lag_values(tokens, positions, lag, -1).view(np.uint64)
            for lag in self.shape.distances
        }
        rows = np.empty((len(self.shape.features), len(tokens)), np.int32)
        for feature_index, feature in enumerate(self.shape.features):
            rolling_hash = np.array([feature_index + 1], np.uint64)
            for distance in feature:
                rolling_hash = (
                    rolling_hash * ROLLING_HASH_MULTIPLIER + history[distance]
                )
            rows[feature_index] = mix64(rolling_hash) >> np.uint64(
                64 - self.shape.table_bits
            )
        return rows

    def _lots(
        self, symbols: np.ndarray, offsets: np.ndarray, word_hashes: np.ndarray | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of token indices that use the same set of features, along with those features' root rows.

        Within a chunk, tokens of the same class are adjacent, so the rows they share are fetched once.
        """
        word_hashes = (
            np.zeros(len(symbols), np.uint32) if word_hashes is None else word_hashes
        )
        positions = concat_ranges(
            np.zeros(len(offsets) - 1, np.int64), np.diff(offsets)
        )
        has_word_hash = word_hashes != 0
        symbol_rows = self._feature_rows(symbols.astype(np.int64), positions)
        word_rows = self._feature_rows(
            word_hashes.astype(np.int64) << 16 | symbols, positions
        )
        feature_masks = np.zeros(len(symbols), np.uint16)
        for feature_index, feature in enumerate(self.shape.features):
            for distance in feature:
                feature_masks |= (
                    _lag_values(has_word_hash, positions, distance, False).astype(
                        np.uint16
                    )
                    << feature_index
                )
        order = np.lexsort((symbols, feature_masks))
        for start, end in pairwise(
            np.unique(sizes_to_offsets(np.bincount(feature_masks)))
        ):
            mask = feature_masks[order[start]]
            features = [
                *symbol_rows,
                *(
                    rows
                    for feature_index, rows in enumerate(word_rows)
                    if mask >> feature_index & 1
                ),
            ]
            for token_indices in np.array_split(
                order[start:end], -((start - end) // _TOKENS_PER_CHUNK)
            ):
                yield token_indices, np.array(
                    [rows.take(token_indices) for rows in features]
                )

    def _decisions(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        word_hashes: np.ndarray | None,
        places: np.ndarray | None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per chunk, each decision's token index, active weight rows, class and observed choice."""
        for token_indices, root_rows in self._lots(symbols, offsets, word_hashes):
            input_indices, classes, targets = self.tree.paths(
                symbols[token_indices], 0 if places is None else places[token_indices]
            )
            rows = root_rows.take(input_indices, axis=1) + classes
            rows &= len(self.weights) - 1
            yield token_indices[input_indices], rows, classes, targets

    def _odds(
        self, rows: np.ndarray, classes: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield, per batch of decisions, its slice, the unnormalised scores of all choices, and their normalisers."""
        ones = np.ones(self.shape.choices, np.float32)
        for start in range(0, len(classes), _BATCH_DECISIONS):
            batch = slice(start, start + _BATCH_DECISIONS)
            scores = self.weights.take(rows[0, batch], axis=0)
            for feature_rows in rows[1:, batch]:
                scores += self.weights.take(feature_rows, axis=0)
            np.exp(scores, out=scores)
            scores *= self.tree.priors.take(classes[batch], axis=0)
            yield batch, scores, scores @ ones

    def log10_chances(
        self, symbols: np.ndarray, offsets: np.ndarray, word_hashes=None, places=None
    ) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens."""
        log_probs = np.zeros(len(symbols))
        for token_indices, rows, classes, targets in self._decisions(
            symbols, offsets, word_hashes, places
        ):
            probs = np.empty(len(token_indices))
            for batch, scores, totals in self._odds(rows, classes):
                probs[batch] = (
                    scores.take(
                        np.arange(0, scores.size, self.shape.choices) + targets[batch]
                    )
                    / totals
                )
            np.add.at(log_probs, token_indices, np.log10(probs))
        return log_probs

    def add_counts(
        self,
        counts: FeatureCounts,
        symbols: np.ndarray,
        offsets: np.ndarray,
        word_hashes=None,
        places=None,
    ) -> None:
        """Accumulate observed and expected counts for each weight. Their difference is the log-likelihood gradient."""
        observed_cells = [np.empty(0, np.uint32)]
        for _, rows, classes, targets in self._decisions(
            symbols, offsets, word_hashes, places
        ):
            paired_probs = np.empty(
                (self.shape.choices // 2, len(targets)), np.complex64
            )
            for batch, scores, totals in self._odds(rows, classes):
                paired_probs[:, batch] = (scores / totals[:, None]).view(np.complex64).T
            counts.expect(rows, paired_probs)
            observed_cells.append(
                (
                    rows.astype(np.uint32) * self.shape.choices
                    + targets.astype(np.uint32)
                ).ravel()
            )
            if sum(map(len, observed_cells)) > _CELLS_PER_SWEEP:
                counts.observe(np.concatenate(observed_cells))
                del observed_cells[1:]
        counts.observe(np.concatenate(observed_cells))


def _lag_values(
    values: np.ndarray, positions: np.ndarray, distance: int, fill_value: int
) -> np.ndarray:
    """Return the value `distance` positions before each token in its text, or `fill_value` if there is none."""
    return np.where(positions >= distance, np.roll(values, distance), fill_value)
