"""Parquet tables with atomic commits.

A commit is a subdirectory that is written under a hidden name and then renamed, so it requires a
file system with atomic renames, as streaming checkpoints do. Each commit has a label that serves as
an idempotency key: committing the same label again is a no-op, so replaying a micro-batch is safe.
A `base` commit replaces all earlier commits and a `delta` commit adds to them. Superseded commits
are never deleted here, since a reader may still be using them; `superseded` lists them for a
retention policy.

A table supports one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearsay.runtime import clone_session
from hearsay.storage import Folder

COMMIT_NO_COLUMN = "commit_no"
# A DataFrame to commit, or a factory that is only called if the label has not been committed yet.
DataFrameOrFactory = DataFrame | Callable[[], DataFrame]

# Only Spark's DataSource V2 Parquet reader supports aggregate pushdown to file footers.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}
_COMMIT_NAME_PATTERN = re.compile(r"commit-(\d+)-(base|delta)-(.+)")


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits while a write is in progress."""


@dataclass(frozen=True)
class Commit:
    number: int
    is_base: bool
    label: str
    location: str


class CommitLog:
    """The log of commits in one directory, independent of their file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def history(self) -> list[Commit]:
        """Return all commits, oldest first."""
        matches = filter(None, map(_COMMIT_NAME_PATTERN.fullmatch, self.folder.names()))
        return [
            Commit(int(m[1]), m[2] == "base", m[3], f"{self.folder.location}/{m[0]}")
            for m in matches
        ]

    def newest(self) -> Commit | None:
        return next(reversed(self.history()), None)

    def live(self, after: int = 0) -> list[Commit]:
        """Return the commits in the current snapshot with a number greater than `after`, oldest first."""
        return [commit for commit in self._at_last_base()[1] if commit.number > after]

    def superseded(self) -> list[Commit]:
        return self._at_last_base()[0]

    def find(self, label: str | None) -> Commit | None:
        return label and next(
            (commit for commit in self.history() if commit.label == label), None
        )

    def _at_last_base(self) -> tuple[list[Commit], list[Commit]]:
        commits = self.history()
        base_index = max(
            (i for i, commit in enumerate(commits) if commit.is_base), default=0
        )
        return commits[:base_index], commits[base_index:]

    def commit(
        self,
        write_fn: Callable[[str, int], object],
        label: str | None = None,
        base: bool = False,
    ) -> Commit:
        """Atomically commit the output of `write_fn(location, number)`, unless `label` is already committed."""
        if existing := self.find(label):
            return existing
        label = label or uuid.uuid4().hex
        previous = self.newest()
        commit_no = previous.number + 1 if previous else 1
        name = f"commit-{commit_no:010d}-{'base' if base else 'delta'}-{label}"
        with self.folder.staging() as staging_dir:
            write_fn(staging_dir, commit_no)
            if self.newest() != previous:
                raise ConcurrentWriteError(
                    f"{self.folder.location} changed during the write"
                )
            self.folder.adopt(staging_dir, name)
        return Commit(commit_no, base, label, f"{self.folder.location}/{name}")


class AppendTable:
    """An append-only table. Each row records the commit that wrote it in `commit_no`."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.log = CommitLog(spark, path)
        self._fields = StructType.fromDDL(schema)
        self._stored_schema = f"{schema}, {COMMIT_NO_COLUMN} bigint"

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given commits. Later commits don't affect the result."""
        return self._open(self.spark, commits)

    def footers(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Like `read`, but with aggregate pushdown, so counts and numeric min/max come from Parquet statistics."""
        return self._open(clone_session(self.spark, _AGGREGATE_PUSHDOWN_CONF), commits)

    def latest(self, column: str) -> Any:
        """Return the maximum of a numeric column that increases across commits, or None if the table is empty."""
        remaining = self.log.live()
        max_value = None
        batch_size = 1
        while remaining and max_value is None:
            max_value = (
                self.footers(remaining[-batch_size:]).agg(F.max(column)).first()[0]
            )
            remaining = remaining[:-batch_size]
            batch_size = batch_size * 16
        return max_value

    def read_newest(self) -> DataFrame:
        """Read the most recently written rows, even if the table has since been compacted."""
        latest = self.log.newest()
        return (
            self.read([latest]).where(f"{COMMIT_NO_COLUMN} >= {latest.number - 1}")
            if latest
            else self.read([])
        )

    def read_after(self, commit_no: int) -> DataFrame:
        """Read the rows added after `commit_no`. Files of earlier commits are neither listed nor opened."""
        return self.read(self.log.live(after=commit_no)).where(
            f"{COMMIT_NO_COLUMN} > {commit_no}"
        )

    def read_stream(self) -> DataFrame:
        """Read the table as a stream of whole commits. It must not be compacted while it is being streamed."""
        self.log.folder.create()
        reader = self.spark.readStream.schema(self._stored_schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.log.folder.location)

    def append(self, rows: DataFrameOrFactory, label: str | None = None) -> DataFrame:
        """Append the rows, unless `label` is already committed. Return the rows of that commit."""
        return self.read([self._commit(rows, label, base=False)])

    def note(
        self, rows: Sequence[Mapping[str, Any]], label: str | None = None
    ) -> Commit:
        """Append a few rows held on the driver, such as counters, without running a Spark job."""
        schema = to_arrow_schema(self._fields).append(
            pa.field(COMMIT_NO_COLUMN, pa.int64())
        )

        def write_parquet(location: str, commit_no: int) -> None:
            buffer = pa.BufferOutputStream()
            pq.write_table(
                pa.Table.from_pylist(
                    [{**row, COMMIT_NO_COLUMN: commit_no} for row in rows], schema
                ),
                buffer,
            )
            Folder(self.spark, location).write(
                "part-00000.parquet", buffer.getvalue().to_pybytes()
            )

        return self.log.commit(write_parquet, label)

    def replace(self, rows: DataFrameOrFactory, label: str | None = None) -> DataFrame:
        """Like `append`, but overwrite the whole table."""
        return self.read([self._commit(rows, label, base=True)])

    def compact(self) -> None:
        """Compact a stream's many small commits into one. Spark coalesces small files on read, so few are written."""

        def rewrite(location: str, _commit_no: int) -> None:
            self._write(self.read(), location)

        if len(self.log.live()) > 1:
            self.log.commit(rewrite, base=True)

    def _open(self, spark: SparkSession, commits: Sequence[Commit] | None) -> DataFrame:
        locations = [
            commit.location
            for commit in (self.log.live() if commits is None else commits)
        ]
        return spark.read.schema(self._stored_schema).parquet(
            *locations, recursiveFileLookup=True
        )

    def _conform(self, rows: DataFrameOrFactory, commit_no: int) -> DataFrame:
        """Cast `rows` to the table schema, filling missing columns with nulls."""
        rows = rows if isinstance(rows, DataFrame) else rows()
        input_cols = set(rows.columns)
        cast_exprs = [
            f"CAST({field.name if field.name in input_cols else 'NULL'} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self._fields
        ]
        return rows.selectExpr(*cast_exprs, f"{commit_no}L AS {COMMIT_NO_COLUMN}")

    def _write(self, rows: DataFrame, location: str) -> None:
        rows.write.parquet(location)

    def _commit(
        self, rows: DataFrameOrFactory, label: str | None, base: bool
    ) -> Commit:
        return self.log.commit(
            lambda location, number: self._write(self._conform(rows, number), location),
            label,
            base,
        )


class KeyedTable(AppendTable):
    """A merge-on-read table with one current row per key. An upsert writes only the changed rows.

    Readers take the latest row for each key. The table is fully rewritten every `MAX_DELTAS` upserts,
    which bounds the number of commits that a read has to merge.
    """

    MAX_DELTAS = 31

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def current(self) -> DataFrame:
        live_commits = self.log.live()
        versions_df = self.read(live_commits)
        return (
            self.newest(versions_df)
            if len(live_commits) > 1
            else versions_df.drop(COMMIT_NO_COLUMN)
        )

    def newest(self, versions_df: DataFrame) -> DataFrame:
        """Return the latest row per key in `versions_df`, which comes from `read` and may be filtered by key."""
        values = struct(*(name for name in self._fields.names if name not in self.keys))
        return (
            versions_df.groupBy(*self.keys)
            .agg(max_by(values, COMMIT_NO_COLUMN).alias("row"))
            .select(*self.keys, "row.*")
        )

    def upsert(self, rows: DataFrameOrFactory, label: str | None = None) -> None:
        """Insert or replace `rows`, which must be unique by key."""
        live_commits = self.log.live()

        def build_snapshot() -> DataFrame:
            return self.newest(
                self.read(live_commits).union(
                    self._conform(rows, live_commits[-1].number + 1)
                )
            )

        needs_compaction = len(live_commits) > self.MAX_DELTAS
        self._commit(
            build_snapshot if needs_compaction else rows, label, base=needs_compaction
        )

    def compact(self) -> None:
        self.replace(self.current)
