"""Replay a recorded table through a streaming service, for backfills and pre-deployment testing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from hearsay.runtime import new_scratch_path, with_session_conf
from hearsay.storage import Folder
from hearsay.streaming.progress import await_termination


def _compute_batch_bounds(df: DataFrame, order_by: str, num_batches: int) -> list:
    """Return the inclusive upper bound of each batch but the last, or an empty list if there are no values."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    [[bounds]] = df.agg(percentile_approx(expr(order_by), quantiles, 100)).collect()
    return (bounds or [])[:-1]


def _batch_index_from_bounds(order_by: str, bounds: list) -> Column:
    return expr(" + ".join(["0", *(f"int({order_by} > {bound})" for bound in bounds)]))


def assign_batch_index(df: DataFrame, order_by: str, num_batches: int) -> Column:
    """Return each row's zero-based batch index, for roughly equal batches by the numeric expression `order_by`."""
    return _batch_index_from_bounds(
        order_by, _compute_batch_bounds(df, order_by, num_batches)
    )


def split_into_batches(
    df: DataFrame, order_by: str, num_batches: int
) -> list[DataFrame]:
    """Return one DataFrame per batch. Bounds are also applied as plain range filters to enable predicate pushdown."""
    bounds = _compute_batch_bounds(df, order_by, num_batches)
    batches = [
        df.where(_batch_index_from_bounds(order_by, bounds) == i)
        for i in range(num_batches)
    ]
    for i, bound in enumerate(bounds):
        batches[i] = batches[i].where(f"{order_by} <= {bound}")
        batches[i + 1] = batches[i + 1].where(f"{order_by} > {bound}")
    return batches


def replay(
    df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    order_by: str,
    num_batches: int = 3,
) -> None:
    """Stream the rows, unchanged, through a service in roughly equal batches, and wait for completion.

    Batches are ordered by the numeric expression `order_by`. The service is started and stopped for
    each batch, so it has to recover from its checkpoint every time.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "replay")
    staging_folder = Folder(spark, f"{folder}/waiting")
    input_folder = Folder(spark, f"{folder}/inbox")

    indexed_df = df.withColumn(
        "instalment", assign_batch_index(df, order_by, num_batches)
    )
    # Allow one open writer per batch, so that tasks stream their rows instead of sorting them all in memory.
    output_df = with_session_conf(
        indexed_df, {"spark.sql.maxConcurrentOutputFileWriters": str(num_batches + 1)}
    )
    output_df.write.partitionBy("instalment").parquet(staging_folder.location)

    input_folder.create()
    stream = (
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(input_folder.location)
    )
    written_partitions = staging_folder.names()
    for partition in (f"instalment={i}" for i in range(num_batches)):
        if partition in written_partitions:
            input_folder.adopt(f"{staging_folder.location}/{partition}", partition)
        await_termination(start_query(stream))
