"""Archive rotation: write records buffered in a table to closed archive files."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    desc,
    expr,
    length,
    lit,
    min_by,
    unix_seconds,
    when,
)

from hearsay.functions.clock import SECONDS_PER_HOUR, Rotation, floor_time
from hearsay.functions.columns import alias_columns, sql
from hearsay.functions.framing import HEADER, framed_bytes
from hearsay.functions.names import PUBLISHED_PREFIX, archive_name, zero_pad
from hearsay.jobs.counters import Gauges, GaugeQuery
from hearsay.operators.lookups import (
    broadcast_if_small,
    single_partition_if_few_rows,
    single_partition_if_small_table,
)
from hearsay.operators.metrics import (
    CURRENT_FILE_KEY,
    OPEN_BYTES_KEY,
    OPEN_MESSAGES_KEY,
)
from hearsay.runtime import checkpoint_measuring
from hearsay.sinks.archives import write_archives
from hearsay.sinks.tables import COMMIT_NO_COLUMN, AppendTable, Commit, KeyedTable
from hearsay.sources.files import current_file_size
from hearsay.storage import Folder

logger = logging.getLogger(__name__)

# One row per period (keyed by its start in Unix seconds): the file to append to, the number of times it was
# closed, and the last commit archived for that period. The last two columns describe the rotation that wrote
# the row: the last commit fully archived across all periods at that time, and the period it left open.
LEDGER_SCHEMA = (
    "period bigint, file_path string, stored_bytes bigint, closings bigint, written_through bigint,"
    " settled_through bigint, open_period bigint"
)
# Late records are buffered for up to this long, because appending to a closed file copies the whole file.
GRACE_SECONDS = 6 * SECONDS_PER_HOUR
# Above this many records per period, sorting and compressing a file is split across multiple tasks.
SMALL_FILE_RECORDS = 1 << 15
_FILE_OPENED_KEY = "archiver.current_file_opened"


def _summarize_periods(waiting: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each period's record count, first and last commit, first arrival time (`opened`) and ledger entry.

    The arrival time comes from the first commit, so later commits cannot change a partially written file's name.
    """
    by_commit = waiting.groupBy("period", COMMIT_NO_COLUMN).agg(
        *sql(opened="min_by(arrival_ts, seq)", records="count(*)")
    )
    ledger_entries = ledger.selectExpr(
        "period", "struct(file_path, stored_bytes, closings, written_through) AS entry"
    )
    commit_aggs = alias_columns(
        first_commit=F.min(COMMIT_NO_COLUMN),
        last_commit=F.max(COMMIT_NO_COLUMN),
        opened=min_by("opened", COMMIT_NO_COLUMN),
    )
    # One partition is enough: the row count depends on the number of periods and commits, not on data volume.
    return (
        by_commit.unionByName(ledger_entries, allowMissingColumns=True)
        .coalesce(1)
        .groupBy("period")
        .agg(*commit_aggs, *sql(records="sum(records)", entry="max(entry)"))
        .select("*", "entry.*")
        .drop("entry")
    )


class Archiver:
    """Writes each record of an append-only table exactly once to its hourly or daily archive file.

    Records in the open period stay in the table, where any number of tasks can append to them. Closed
    files are written to `daily/` in the data folder for the uploader to pick up. The ledger is committed
    after the files; if a run fails in between, the next run idempotently rewrites the same records to
    the same locations.

    A record that arrives after its period has closed is buffered for a grace period and then appended
    to that period's file. If the file has since been deleted, a new part file is created. With
    `extend=False`, late records always go to a new part file at the next rotation, so closed files are
    immutable; records are then also split by the `piece` column to limit file size.
    """

    def __init__(
        self,
        table: AppendTable,
        data_folder: str,
        rotation: Rotation = Rotation.HOURLY,
        as_records: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        compressed: bool = False,
        extend: bool = True,
        grace_seconds: int = GRACE_SECONDS,
    ):
        """`as_records` maps table rows to the columns `seq`, `arrival_ts`, `record` and `commit_no`."""
        self._table = table
        self._as_records = as_records
        self._location = Folder(table.spark, data_folder).location
        self._ledger = KeyedTable(
            table.spark, f"{data_folder}/periods", LEDGER_SCHEMA, ["period"]
        )
        self._rotation = Rotation(rotation)
        self._compressed = compressed
        self._extend = extend
        self._grace_seconds = max(
            grace_seconds if extend else 0, self._rotation.seconds
        )
        self._progress: tuple[Commit | None, int, int | None] = (None, 0, None)

    def open_file(self, added: DataFrame, before: Gauges) -> GaugeQuery:
        """Build the open file's gauge query for the `added` batch. Late rows never move the open period backwards."""
        sized_records = self._with_period(added).withColumn("size", length("record"))
        period_aggs = sql(
            opened="min_by(arrival_ts, seq)",
            latest="unix_seconds(max(arrival_ts))",
            records="count(*)",
        )
        latest_period = (
            sized_records.groupBy("period")
            .agg(*period_aggs, F.sum(framed_bytes("size")).alias("bytes"))
            .orderBy(desc("period"))
            .limit(1)
            .select(
                "*",
                *alias_columns(
                    name=archive_name("opened", self._rotation),
                    since=unix_seconds("opened"),
                ),
            )
        )
        return GaugeQuery(
            latest_period.drop("opened"), partial(self._open_file_gauges, before)
        )

    def _open_file_gauges(self, before: Gauges, newest: Row) -> Gauges:
        previous_period = self._open_period(before)
        new_file_gauges = {}
        if previous_period is not None and newest.period < previous_period:
            return {}
        if newest.period != previous_period:
            new_file_gauges = {
                CURRENT_FILE_KEY: newest.name,
                _FILE_OPENED_KEY: newest.since,
            }
            before = {
                **new_file_gauges,
                OPEN_MESSAGES_KEY: 0,
                OPEN_BYTES_KEY: len(HEADER),
            }
        return {
            **new_file_gauges,
            OPEN_MESSAGES_KEY: before[OPEN_MESSAGES_KEY] + newest.records,
            OPEN_BYTES_KEY: before[OPEN_BYTES_KEY] + newest.bytes,
            "archiver.seconds_since_rotation": max(
                newest.latest - before[_FILE_OPENED_KEY], 0
            ),
        }

    def rotate(self, open_file: Gauges) -> DataFrame | None:
        """Close earlier periods if the open period has changed. Returns the files written, if any."""
        (settled, previous_period), current_period = (
            self._last_rotation(),
            self._open_period(open_file),
        )
        if current_period in (None, previous_period):
            return None
        with_late = (
            previous_period is None
            or current_period // self._grace_seconds
            != previous_period // self._grace_seconds
        )
        return self._close_periods(settled, current_period, with_late)

    def close(self) -> DataFrame:
        """Close all periods and return the files written."""
        written_files = self._close_periods(
            self._last_rotation()[0], open_period=None, with_late=True
        )
        files_schema = "file_path string, stored_bytes bigint, modified_ts timestamp, source string"
        return (
            self._table.spark.read.schema(files_schema).parquet()
            if written_files is None
            else written_files
        )

    def _open_period(self, gauges: Gauges) -> int | None:
        seconds = self._rotation.seconds
        return (
            int(gauges[_FILE_OPENED_KEY]) // seconds * seconds
            if _FILE_OPENED_KEY in gauges
            else None
        )

    def _last_rotation(self) -> tuple[int, int | None]:
        """Return the last fully archived commit and the period left open by the last rotation."""
        if (latest_commit := self._ledger.log.newest()) != self._progress[0]:
            sorted_entries = self._ledger.read([latest_commit]).orderBy(
                desc("settled_through"), desc("written_through")
            )
            self._progress = (
                latest_commit,
                *sorted_entries.select("settled_through", "open_period").first(),
            )
        return self._progress[1:]

    def _with_period(self, rows: DataFrame) -> DataFrame:
        period = unix_seconds(floor_time("arrival_ts", self._rotation.seconds))
        return self._as_records(rows).withColumn("period", period)

    def _source(self) -> Column:
        return concat(lit(f"{self._location}/"), "file_path")

    def _new_path(self, part: Column | None = None) -> Column:
        return concat(
            lit(PUBLISHED_PREFIX),
            archive_name("opened", self._rotation, self._compressed, part),
        )

    def _unwritten(self, waiting: DataFrame) -> DataFrame:
        """Return periods with unwritten records, each with its `file_path` and the existing `stored_bytes` to keep."""
        periods = (
            _summarize_periods(
                waiting, self._ledger.newest(self._ledger.read().coalesce(1))
            )
            .fillna(0, ["closings", "written_through"])
            .where("last_commit > written_through")
        )
        if self._extend and self._ledger.log.newest():
            next_part_path = self._new_path(zero_pad(col("closings") + 1, 3))
            periods = periods.withColumn(
                "is_held", current_file_size(self._source()) >= col("stored_bytes")
            ).withColumns(
                {
                    "file_path": when(col("is_held"), col("file_path")).when(
                        expr("closings > 0"), next_part_path
                    ),
                    "stored_bytes": expr("if(is_held, stored_bytes, NULL)"),
                }
            )
        return periods.withColumn("file_path", coalesce("file_path", self._new_path()))

    def _close_periods(
        self, settled: int, open_period: int | None, with_late: bool
    ) -> DataFrame | None:
        pending_rows = self._table.read_after(settled)
        unwritten_periods, metrics = checkpoint_measuring(
            self._unwritten(
                self._with_period(single_partition_if_small_table(pending_rows))
            )
            .withColumn("open_period", lit(open_period).cast("long"))
            .withColumn(
                "is_due",
                expr(
                    f"(period >= open_period) IS NOT TRUE AND ({with_late} OR closings = 0)"
                ),
            ),
            due=count_if("is_due"),
            most_records=expr("max(if(is_due, records, 0))"),
            settled=expr(
                "coalesce(min(if(is_due, NULL, first_commit - 1)), max(last_commit))"
            ),
        )
        if not metrics["due"]:
            self._progress = self._ledger.log.newest(), settled, open_period
            return None

        logger.info(
            "closing %d %s archives in %s",
            metrics["due"],
            self._rotation.value,
            self._location,
        )
        due_periods = unwritten_periods.where("is_due")
        due_lookup = broadcast_if_small(due_periods, metrics["due"])
        records = (
            self._with_period(pending_rows)
            .join(due_lookup, "period")
            .where(f"{COMMIT_NO_COLUMN} > written_through")
        )
        written_files = self._write(
            records, due_lookup, all_small=metrics["most_records"] <= SMALL_FILE_RECORDS
        )

        progress_cols = sql(
            closings="closings + 1",
            written_through="last_commit",
            settled_through=str(metrics["settled"]),
        )
        if self._extend:
            ledger_updates = due_lookup.select(
                "period", "file_path", "open_period", *progress_cols
            ).join(written_files, "file_path")
        else:
            ledger_updates = due_periods.select("period", "open_period", *progress_cols)
        self._ledger.upsert(
            single_partition_if_few_rows(ledger_updates, metrics["due"])
        )
        self._progress = self._ledger.log.newest(), metrics["settled"], open_period
        return written_files.selectExpr(
            "file_path", "stored_bytes", "written_ts AS modified_ts", "source"
        )

    def _write(self, records: DataFrame, due: DataFrame, all_small: bool) -> DataFrame:
        append_offsets = None
        if not self._extend:
            part = concat_ws(
                "-", zero_pad(col("closings") + 1, 3), zero_pad(col("piece"), 7)
            )
            records = records.withColumn("file_path", self._new_path(part))
        elif self._ledger.log.newest():
            append_offsets = due.selectExpr("file_path", "stored_bytes AS kept_bytes")
        return write_archives(
            records,
            self._location,
            [COMMIT_NO_COLUMN, "seq"],
            append_offsets,
            all_small,
        )
