"""Spark session setup, shared scratch storage, and helpers for truncating lineage."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import lru_cache, partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import count, from_json, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

from hearsay.storage import Folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

DEFAULT_SESSION_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Micro-batches rebuild the same plans repeatedly, so reduce planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    # Only hex digits are ever lower-cased, and the Unicode case tables take seconds to load.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The library also works with any other session."""
    builder = SparkSession.builder.appName("hearsay").config(
        map={**DEFAULT_SESSION_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share, named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; it then gets a temporary folder that lasts
    as long as the application.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or current_checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = Folder(spark, f"file:{tempfile.gettempdir()}").reserve_until_exit(
            "hearsay-"
        )
    if not current_checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{Folder(spark, get_shared_dir(spark)).location}/hearsay-{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def brief_checkpoint(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint `rows` and clean up the files on context exit instead of waiting for garbage collection."""
    checkpointed_df = checkpoint(rows)
    try:
        yield checkpointed_df
    finally:
        cleaner = rows.sparkSession.sparkContext._jsc.sc().cleaner()
        if cleaner.isDefined():
            cleaner.get().doCleanCheckpoint(
                checkpointed_df._jdf.queryExecution().analyzed().rdd().id()
            )


def _rebind_to_session(rows: DataFrame, java_session: Any) -> DataFrame:
    dataset_cls = getattr(
        rows.sparkSession._jvm, "org.apache.spark.sql.classic.Dataset"
    )
    return DataFrame(
        dataset_cls.ofRows(java_session, rows._jdf.queryExecution().analyzed()),
        rows.sparkSession,
    )


@lru_cache(maxsize=32)
def _cached_session_clone(
    java_session: Any, _its_settings: str, changes: frozenset[tuple[str, str]]
) -> Any:
    cloned_session = java_session.cloneSession()
    for key, value in changes:
        cloned_session.conf().set(key, value)
    return cloned_session


def _get_session_clone(java_session: Any, settings: Mapping[str, str]) -> Any:
    """Return a cached clone of the session with `settings` applied.

    Executors recompile generated code for every session, so the clone is reused until the original's
    configuration changes.
    """
    return _cached_session_clone(
        java_session,
        java_session.conf().getAll().toString(),
        frozenset(settings.items()),
    )


def with_session_conf(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind `rows` to a clone of its session with `settings` applied, so other jobs are unaffected."""
    return _rebind_to_session(
        rows, _get_session_clone(rows._jdf.sparkSession(), settings)
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a clone of the session, for `settings` that must be in effect when a source is opened."""
    return SparkSession(
        spark.sparkContext, _get_session_clone(spark._jsparkSession, settings)
    )


def checkpoint_measuring(
    rows: DataFrame, settings: Mapping[str, str] | None = None, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` under `settings` and compute the numeric aggregates in `measures` in the same pass.

    The metrics are read from the executed plan. An `Observation` would wait for a listener event that a busy
    cluster may drop, and in Spark 4.1 it leaves the session unable to serialise trained ML models.
    """
    agg_exprs = [expr.alias(name) for name, expr in measures.items()]
    observed_df = rows.observe("measures", *agg_exprs)
    if settings:
        observed_df = with_session_conf(observed_df, settings)
    checkpointed_df = _rebind_to_session(
        checkpoint(observed_df), rows._jdf.sparkSession()
    )
    observed_metrics = (
        observed_df._jdf.queryExecution().observedMetrics().get("measures")
    )
    if observed_metrics.isEmpty():
        # Spark optimises away the whole plan, including the observe node, if it can prove the result is empty.
        return checkpointed_df, checkpointed_df.agg(*agg_exprs).first().asDict()
    return checkpointed_df, {
        name: observed_metrics.get().get(i) for i, name in enumerate(measures)
    }


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `rows` and return the result with its row count."""
    checkpointed_df, metrics = checkpoint_measuring(rows, size=count("*"))
    return checkpointed_df, metrics["size"]


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_to_parquet(rows: DataFrame) -> tuple[DataFrame, int]:
    """Write `rows` to a temporary Parquet table and return the table with its row count.

    Prefer this to `checkpoint_and_count` for data that is read many times: Parquet gives vectorised reads,
    column pruning and accurate size statistics. The table is deleted when the application exits.
    """
    spark = rows.sparkSession
    table_df = write_table(
        rows, Folder(spark, get_shared_dir(spark)).reserve_until_exit("hearsay-table-")
    )
    return table_df, table_df.count()


def without_size_estimate(rows: DataFrame) -> DataFrame:
    """Drop the size estimate of `rows`, so the planner treats it as large until it has runtime statistics."""
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.javaRDD(), rows._jdf.schema()),
        spark,
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame of numbers and strings in the JVM, avoiding a Python task."""
    row_schema = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(row_schema.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(row_schema)))
    )


def collect_single_rows(*dfs: DataFrame) -> list[Row | None]:
    """Collect each DataFrame's row, or None if it is empty, in a single action. Each must have at most one row."""
    struct_dfs = [
        df.select(struct("*").alias(f"frame_{i}")) for i, df in enumerate(dfs)
    ]
    collected_rows = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs
    ).collect()
    return [
        next((row[i] for row in collected_rows if row[i] is not None), None)
        for i in range(len(dfs))
    ]


def stored_bytes(table_df: DataFrame) -> int:
    """Return the size of a table's files from Spark's file listing. The plan must only scan and filter."""
    return int(table_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, falling back to the default parallelism."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
