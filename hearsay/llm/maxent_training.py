"""Fit the `maxent` weights with synchronous gradient updates, without aggregating on a single node.

The weights are stored as a table in the shared directory, with one row per part. In each step, every task loads
them and sums the gradient over its texts. The sums are shuffled by part, and each part is updated by the task
that receives it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from hearsay.llm.arrays import rebatch_by_size, flatten_values
from hearsay.llm.corpus import materialise, workspace
from hearsay.llm.maxent import ClassTree, FeatureCounts, ModelShape, Softmax
from hearsay.storage import resolve

# The precision of the Gaussian prior on each weight, and the maximum change to a weight per step.
PRIOR_PRECISION = 2.5
MAX_WEIGHT_UPDATE = 0.5
_NUM_WEIGHT_PARTS = 64


@dataclass(frozen=True)
class StoredWeights:
    """A weight table stored as Parquet files. Missing parts default to zero."""

    shape: ModelShape
    files: Sequence[str] = ()

    def load(self) -> np.ndarray:
        weights = self.shape.table()
        parts = np.array_split(weights.ravel(), _NUM_WEIGHT_PARTS)
        for filesystem, path in map(resolve, map(unquote, self.files)):
            with filesystem.open_input_file(path) as file:
                for part, values in zip(
                    *pq.ParquetFile(file).read(["part", "weights"], use_threads=False)
                ):
                    parts[part.as_py()][:] = _decode_floats(values)
        return weights


def _decode_floats(cell: pa.Scalar) -> np.ndarray:
    return np.frombuffer(cell.as_buffer(), np.float32)


def _to_record_batch(part: int, **arrays: np.ndarray) -> pa.RecordBatch:
    columns = {
        name: [values.astype(np.float32).tobytes()] for name, values in arrays.items()
    }
    return pa.record_batch({"part": [part], **columns})


def _compute_gradients(
    sequences: DataFrame, weights: StoredWeights, tree: ClassTree
) -> DataFrame:
    """Compute the log-likelihood `gradient` and a `curvature` bound (the expected counts) per task and `part`."""

    def compute_partition_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        softmax = Softmax(weights.shape, tree, weights.load())
        counts = FeatureCounts(weights.shape)
        for batch in rebatch_by_size(batches, "symbols", 1 << 19):
            word_hashes, places = (
                flatten_values(batch[name], np.uint32)[0]
                for name in ("words", "places")
            )
            softmax.add_counts(
                counts,
                *flatten_values(batch["symbols"], np.uint16),
                word_hashes,
                places,
            )
        counts_by_part = (
            np.array_split(table.ravel(), _NUM_WEIGHT_PARTS)
            for table in (counts.observed, counts.expected())
        )
        for part, (observed, expected) in enumerate(zip(*counts_by_part)):
            yield _to_record_batch(
                part, gradient=observed - expected, curvature=expected
            )

    return sequences.mapInArrow(
        compute_partition_gradients, "part bigint, gradient binary, curvature binary"
    )


def _update_weights(
    gradients: DataFrame, state: DataFrame | None, shape: ModelShape
) -> DataFrame:
    """Return each part's updated `weights` and its `evidence`, the curvature accumulated over all steps so far.

    Each weight is updated by its gradient divided by its curvature, including that of earlier steps. Rare
    features therefore stay near zero, and the step size decays as curvature accumulates. A token's update is
    shared across its active features: all symbol features and about half of the word features.
    """

    def update_part(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = dict.fromkeys(
            ("gradient", "curvature", "weights", "evidence"), np.zeros(1)
        )
        for batch in batches:
            for name in sums.keys() & batch.column_names:
                sums[name] = sum(
                    map(_decode_floats, batch[name].drop_null()), sums[name]
                )
        gradient, curvature, weights, accumulated_curvature = sums.values()
        precision = (
            PRIOR_PRECISION
            + accumulated_curvature
            + 1.5 * len(shape.features) * curvature
        )
        delta = np.clip(gradient / precision, -MAX_WEIGHT_UPDATE, MAX_WEIGHT_UPDATE)
        yield _to_record_batch(
            key[0].as_py(),
            weights=weights + delta,
            evidence=accumulated_curvature + curvature,
        )

    rows = (
        gradients
        if state is None
        else gradients.unionByName(state, allowMissingColumns=True)
    )
    return rows.groupBy("part").applyInArrow(
        update_part, "part bigint, weights binary, evidence binary"
    )


def fit_weights(
    batches: Sequence[DataFrame], shape: ModelShape, tree: ClassTree
) -> StoredWeights:
    """Run one gradient step per batch of `symbols`, `words` and `places`, starting from zero weights.

    Only the latest weights are retained in storage.
    """
    state, weights = None, StoredWeights(shape)
    with ExitStack() as workspace_stack:
        for batch in batches:
            with workspace_stack.pop_all():
                materializer = (
                    materialise
                    if batch is batches[-1]
                    else workspace_stack.enter_context(workspace(batch.sparkSession))
                )
                state = materializer(
                    _update_weights(
                        _compute_gradients(batch, weights, tree), state, shape
                    )
                )
            weights = StoredWeights(shape, state.inputFiles())
    return weights
