"""Task-level computations for `lsh_forest`: MinHash signatures, and per-tile candidate generation and verification."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearsay.llm.arrays import (
    binary_array,
    flatten_values,
    sizes_to_offsets,
    segment_sums,
)
from hearsay.llm.words import ROLLING_HASH_MULTIPLIER, WordBatch, mix64

# Skip verifying a pair if its signature agreement is more than this many standard deviations below the threshold.
AGREEMENT_MARGIN = 6
TILE_KEYS = ("depth", "tree", "node", "low", "high")
_MAX_CELLS_PER_CHUNK = 1 << 22


@dataclass(frozen=True)
class ForestConfig:
    """Similarity criteria for linking two texts, and the dimensions of the LSH forest."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 32
    depth: int = 8
    # Approximate limits on texts and shingles per block. A tile compares two blocks of a node.
    block_texts: int = 1024
    block_shingles: int = 1 << 19

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.miss_chance(self.threshold, 1) > 1 - self.recall
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], with enough trees to reach the recall"
            )

    def miss_chance(self, similarity, depth: int):
        """Return the probability that texts with this similarity share no prefix of length `depth` in any tree."""
        return (1 - similarity**depth) ** self.trees

    def miss_odds(self, similarity, depth: int):
        """Return the expected ratio of missed to found links with this similarity at `depth`."""
        miss_probability = self.miss_chance(similarity, depth)
        return miss_probability / np.maximum(1 - miss_probability, 1e-12)

    def least_depth(self) -> int:
        """Return the longest prefix length that meets the target recall for links exactly at the threshold."""
        return max(
            depth
            for depth in range(1, self.depth + 1)
            if self.miss_chance(self.threshold, depth) <= 1 - self.recall
        )

    def weight(self) -> str:
        """Return a SQL expression for the block capacity, in shingles, used by a set of the given `size`."""
        return f"least(greatest(size, {self.block_shingles // self.block_texts}), {self.block_shingles})"

    def prefix(self, depth: int) -> str:
        """Return a SQL expression for the label prefix of `signature` in `tree`. Each level takes two bytes."""
        return f"substring(signature, tree * {2 * self.depth} + 1, {2 * min(depth, self.depth)})"


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and their offsets. A text shorter than a shingle counts as one."""
    words = WordBatch(pc.utf8_lower(texts))
    short_indices = np.flatnonzero(words.counts < shingle_words)
    short_hashes = np.zeros(len(short_indices), np.uint64)
    for position in range(shingle_words - 1):
        has_word = words.counts[short_indices] > position
        short_hashes[has_word] = (
            short_hashes[has_word] * ROLLING_HASH_MULTIPLIER
            + words.hashes[words.offsets[short_indices[has_word]] + position]
        )
    sizes = np.maximum(words.counts - shingle_words + 1, 0)
    hashes = mix64(
        np.insert(
            words.ngrams(shingle_words)[0],
            sizes_to_offsets(sizes)[short_indices],
            short_hashes,
        )
    )
    offsets = sizes_to_offsets(np.maximum(sizes, 1))
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_new = np.append(True, hashes[1:] != hashes[:-1])
    is_new[offsets[:-1]] = True
    return hashes[is_new], sizes_to_offsets(is_new)[offsets]


def _matrix_to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    return binary_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix)


def compute_signatures(
    texts: pa.Array, forest: ForestConfig
) -> dict[str, pa.Array | np.ndarray]:
    """Compute the `digest`, `size` and MinHash `signature` of each text's shingle set."""
    shingles, offsets = compute_shingle_sets(texts, forest.shingle_words)
    multipliers = mix64(np.arange(forest.trees * forest.depth)).astype(np.uint32) | 1
    odd_hashes = shingles.astype(np.uint32) | 1
    permuted = np.empty_like(odd_hashes)
    min_hashes = [
        np.minimum.reduceat(np.multiply(odd_hashes, multiplier, permuted), offsets[:-1])
        for multiplier in multipliers
    ]
    labels = (np.column_stack(min_hashes) >> 1).astype(np.uint16)
    digests = np.column_stack(
        [
            segment_sums(hashes.view(np.int64), offsets)
            for hashes in (shingles, mix64(shingles))
        ]
    )
    return {
        "digest": _matrix_to_binary_array(digests),
        "size": np.diff(offsets),
        "signature": _matrix_to_binary_array(labels),
    }


def _filter_new_pairs(
    labels: np.ndarray, tree: int, depth: int, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs in `pair_mask` whose longest common prefix has length `depth` and occurs in no earlier tree.

    Rows must be sorted by their label in this tree, so that each child of the node is a contiguous range.
    """
    if depth < labels.shape[2]:
        child_ids = sizes_to_offsets(
            labels[1:, tree, depth] != labels[:-1, tree, depth]
        )
        pair_mask = pair_mask & (child_ids[:, None] != child_ids)
    left, right = np.nonzero(pair_mask)
    prefixes = np.cumsum(labels * mix64(np.arange(labels.shape[2])), axis=2)
    longer_prefixes = prefixes[:, tree + 1 :, depth : depth + 1].reshape(
        len(labels), -1
    )
    other_tree_prefixes = np.hstack([prefixes[:, :tree, depth - 1], longer_prefixes])
    # Similar texts collide in most trees, so filtering a few trees at a time eliminates most pairs early.
    step = other_tree_prefixes.shape[1] if len(left) < 1024 else 1
    for start in range(0, other_tree_prefixes.shape[1], max(step, 1)):
        chunk = other_tree_prefixes[:, start : start + step]
        no_collision = (chunk[left] != chunk[right]).all(axis=1)
        left = left[no_collision]
        right = right[no_collision]
    return left, right


def propose(tile: pa.RecordBatch, forest: ForestConfig) -> pa.RecordBatch | None:
    """Return the tile members in candidate pairs, with their row index (`seat`) and adjacency bitmap (`partners`).

    `found` counts a member's likely links, and `missed` estimates how many similar links share no prefix this long.
    `leader` is the smallest id among the member and the candidates whose signatures indicate a near-certain link.
    """
    signatures = flatten_values(tile["signature"], np.uint16)[0].reshape(len(tile), -1)
    depth = tile["depth"][0].as_py()
    block_ids = tile["block"].to_numpy()
    row_indices = np.arange(len(tile))
    order = row_indices if tile["low"][0] == tile["high"][0] else block_ids
    labels = signatures.reshape(len(tile), forest.trees, forest.depth)
    core = tile["core"].to_numpy()
    left, right = _filter_new_pairs(
        labels,
        tile["tree"][0].as_py(),
        depth,
        (order[:, None] < order) & (core[:, None] != core),
    )
    if not len(left):
        return None

    num_hashes = signatures.shape[1]
    threshold = forest.threshold
    agreement = np.empty(len(left))
    for start in range(0, len(left), _MAX_CELLS_PER_CHUNK // num_hashes):
        chunk = slice(start, start + _MAX_CELLS_PER_CHUNK // num_hashes)
        agreement[chunk] = (signatures[left[chunk]] == signatures[right[chunk]]).sum(
            axis=1, dtype=np.uint32
        ) / num_hashes
    is_candidate = agreement >= threshold - AGREEMENT_MARGIN * math.sqrt(
        threshold * (1 - threshold) / num_hashes
    )
    if not is_candidate.any():
        return None

    candidate_indices, endpoints = np.unique(
        np.append(left[is_candidate], right[is_candidate]), return_inverse=True
    )
    adjacency = np.zeros((len(candidate_indices), len(candidate_indices)), bool)
    adjacency[tuple(endpoints.reshape(2, -1))] = True
    rows = tile.select([*TILE_KEYS, "member"]).take(candidate_indices)
    agreement = np.tile(agreement[is_candidate], 2)
    is_likely = agreement >= threshold
    is_confident = agreement >= (1 + threshold) / 2
    representatives = rows["member"].to_numpy().copy()
    np.minimum.at(
        representatives,
        endpoints[is_confident],
        representatives[np.roll(endpoints, len(endpoints) // 2)[is_confident]],
    )
    new_columns = {
        "seat": row_indices[: len(candidate_indices)],
        "partners": _matrix_to_binary_array(np.packbits(adjacency, axis=1)),
        "found": np.bincount(endpoints, is_likely),
        "missed": np.bincount(
            endpoints,
            is_likely * forest.miss_odds(np.maximum(agreement, threshold), depth),
        ),
        "leader": representatives,
    }
    return pa.record_batch(dict(zip(rows.column_names, rows.columns)) | new_columns)


def _intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using a product of incidence matrices."""
    num_sets = len(offsets) - 1
    order = np.argsort(shingles)
    equals_next = np.diff(shingles[order]) == 0
    is_repeat = np.append(False, equals_next)
    is_shared = is_repeat | np.append(equals_next, False)
    set_indices = np.repeat(np.arange(num_sets), np.diff(offsets))[order[is_shared]]
    columns = np.cumsum(~is_repeat[is_shared]) - 1
    overlaps = np.zeros((num_sets, num_sets), np.int32)
    chunk_width = _MAX_CELLS_PER_CHUNK // num_sets
    for start in range(0, columns[-1] + 1 if len(columns) else 0, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((num_sets, columns[chunk][-1] - start + 1), np.float32)
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps


def verify(tile: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch | None:
    """Verify a tile's candidate pairs by exact Jaccard similarity.

    Returns each linked member with its number of `links` to documents and its component representative (`leader`).
    """
    shingles, offsets = flatten_values(tile["shingles"], np.uint64)
    left, right = np.nonzero(
        np.unpackbits(
            flatten_values(tile["partners"])[0].reshape(len(tile), -1), axis=1
        )
    )
    overlaps = _intersection_sizes(shingles, offsets)[left, right].astype(np.int64)
    sizes = np.diff(offsets)
    is_linked = (
        overlaps * threshold.denominator
        >= (sizes[left] + sizes[right] - overlaps) * threshold.numerator
    )
    if not is_linked.any():
        return None

    src = np.append(left[is_linked], right[is_linked])
    dst = np.append(right[is_linked], left[is_linked])
    link_counts = np.bincount(src, tile["copies"].to_numpy()[dst]).astype(np.int64)
    representatives = np.arange(len(tile))
    while (representatives[src] != representatives[dst]).any():
        np.minimum.at(representatives, representatives[src], representatives[dst])
        representatives = representatives[representatives]
    linked_indices = np.flatnonzero(link_counts)
    members = tile["member"].to_numpy()
    return pa.record_batch(
        {
            "member": members[linked_indices],
            "leader": members[representatives[linked_indices]],
            "links": link_counts[linked_indices],
        }
    )
