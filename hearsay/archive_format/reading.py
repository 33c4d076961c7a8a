"""Data source readers for archives. As with Spark's built-in formats, files are listed during query planning."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import datasource as pushed
from pyspark.sql.datasource import DataSourceReader, Filter, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearsay.functions.clock import as_utc
from hearsay.functions.names import (
    BZIP2_SUFFIX,
    COMPRESSED_SUFFIX,
    PLAIN_SUFFIX,
    parse_name_time,
)
from hearsay.sources.archive_walk import OK, ArchiveScanner
from hearsay.sources.archives import AUDIT_SCHEMA, SCAN_SCHEMA, audit_file
from hearsay.sources.files import list_folder_entries
from hearsay.storage import CHUNK_BYTES, qualify_path, resolve

_FILE_SCHEMA = (
    "file_path string, is_link boolean, modified_ts timestamp, stored_bytes bigint"
)
SCHEMAS = {
    # Records of about 2 GiB or more exceed the column size limit, so `record` is null and `oversized` holds metadata.
    "records": f"{SCAN_SCHEMA}, oversized struct<record_bytes: bigint, record_sha256: string, opening: binary>",
    "audit": f"{_FILE_SCHEMA}, name_time timestamp, {AUDIT_SCHEMA}",
    "files": f"{_FILE_SCHEMA}, source string",
}
# Read costs in uncompressed-byte equivalents: the overhead of opening a file, and the cost per compressed byte.
_FILE_OPEN_COST_BYTES = 16 << 10
_BZIP2_COST_FACTOR = 8

_FILTER_OPERATORS: dict[type[Filter], Callable[[object, object], bool]] = {
    pushed.EqualTo: operator.eq,
    pushed.GreaterThan: operator.gt,
    pushed.GreaterThanOrEqual: operator.ge,
    pushed.LessThan: operator.lt,
    pushed.LessThanOrEqual: operator.le,
    pushed.In: lambda value, values: value in values,
    pushed.StringStartsWith: str.startswith,
    pushed.StringEndsWith: str.endswith,
    pushed.StringContains: operator.contains,
}


def get_choice_option(options: Mapping[str, str], name: str, *choices: str) -> str:
    """Return an option's value, validated against `choices`. The first choice is the default."""
    if (value := options.get(name, choices[0]).lower()) not in choices:
        raise ValueError(f"the option {name} must be one of: {', '.join(choices)}")
    return value


def get_qualified_path(options: Mapping[str, str]) -> str:
    if "path" not in options:
        raise ValueError("archives need exactly one path")
    return qualify_path(options["path"])


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading `path`, which is either a single archive or a directory to search recursively.

    - `emit`: one row per record (`records`, default), an `audit` row per file, or a metadata-only listing (`files`).
    - `damaged`: for a corrupt file, return the records before the corruption (`salvage`, default), also add a row
      with a null `record_no` (`report`), or raise an error (`fail`).
    - `subfolder`: restrict the listing to this subdirectory. Paths remain relative to `path`.
    - `start`, `end`: read only files whose filename timestamp is in the range [start, end), in UTC.
    - `prune`: see `PruningReader`. `everyTrigger`: see `ArchiveStreamReader`.
    - `minPartitions`, `maxPartitionBytes`: control how files are assigned to partitions. Files are never split.
    """

    root: str
    subfolder: str
    emit: str
    damaged: str
    start: datetime | None
    end: datetime | None
    prune: bool
    every_trigger: bool
    min_partitions: int
    max_partition_bytes: int

    @classmethod
    def parse(cls, options: Mapping[str, str]) -> ReadOptions:
        return cls(
            get_qualified_path(options),
            options.get("subfolder", "").strip("/"),
            get_choice_option(options, "emit", *SCHEMAS),
            get_choice_option(options, "damaged", "salvage", "report", "fail"),
            *(
                (
                    as_utc(datetime.fromisoformat(options[name]))
                    if name in options
                    else None
                )
                for name in ("start", "end")
            ),
            *(
                get_choice_option(options, name, "false", "true") == "true"
                for name in ("prune", "everyTrigger")
            ),
            max(int(options.get("minPartitions", 8)), 1),
            int(options.get("maxPartitionBytes", 1 << 30)),
        )

    def covers(self, timestamp: datetime | None) -> bool:
        if timestamp is None:
            return not (self.start or self.end)
        return (not self.start or self.start <= timestamp) and (
            not self.end or timestamp < self.end
        )


def _estimate_read_cost(file: dict) -> int:
    return _FILE_OPEN_COST_BYTES + file["stored_bytes"] * (
        _BZIP2_COST_FACTOR if file["file_path"].endswith(BZIP2_SUFFIX) else 1
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches up to `CHUNK_BYTES` before sending them to Spark, since most archives are small."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        if buffered and buffered_bytes + batch.get_total_buffer_size() > CHUNK_BYTES:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
        buffered.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
    if buffered:
        yield pa.concat_batches(buffered)


class ArchiveReader(DataSourceReader):
    def __init__(self, options: ReadOptions, schema: StructType):
        self.options = options
        self._schema = to_arrow_schema(schema)

    def archives(self) -> list[dict]:
        """List the archives that currently exist and match the filters, as file-set rows with `name_time`."""
        root = self.options.root
        filesystem, path = resolve(root)
        if filesystem.get_file_info(path).is_file:
            root, _, filename = root.rpartition("/")
            entries = (
                entry
                for entry in list_folder_entries(root, "", recursive=False)
                if entry["file_path"] == filename
            )
        else:
            entries = list_folder_entries(root, self.options.subfolder, recursive=True)
        files = (
            {
                **entry,
                "name_time": parse_name_time(entry["file_path"]),
                "source": f"{root}/{entry['file_path']}",
            }
            for entry in entries
            if entry["stored_bytes"] is not None
            and entry["file_path"].endswith((PLAIN_SUFFIX, COMPRESSED_SUFFIX))
        )
        return list(filter(self._is_wanted, files))

    def deal(self, files: Sequence[dict]) -> list[InputPartition]:
        """Bin-pack files into partitions of similar read cost, largest first to avoid stragglers."""
        target_cost = min(
            self.options.max_partition_bytes,
            sum(map(_estimate_read_cost, files)) / self.options.min_partitions,
        )
        file_groups, group_cost = [], target_cost
        for file in sorted(
            files, key=lambda file: (-_estimate_read_cost(file), file["file_path"])
        ):
            if group_cost >= target_cost:
                file_groups.append([])
                group_cost = 0
            file_groups[-1].append(file)
            group_cost += _estimate_read_cost(file)
        return list(map(InputPartition, file_groups or [[]]))

    def partitions(self) -> list[InputPartition]:
        filesystem, path = resolve(self.options.root)
        if filesystem.get_file_info(path).type == arrow_fs.FileType.NotFound:
            raise FileNotFoundError(f"there is nothing at {self.options.root}")
        return self.deal(self.archives())

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        files = partition.value
        if self.options.emit == "records":
            return _coalesce_batches(
                batch for file in files for batch in self._records(file)
            )
        if self.options.emit == "audit":
            files = [
                file | audit_file(file["file_path"], file["source"]) for file in files
            ]
        return iter([pa.RecordBatch.from_pylist(files, self._schema)])

    def _is_wanted(self, file: dict) -> bool:
        return self.options.covers(file["name_time"])

    def _records(self, file: dict) -> Iterator[pa.RecordBatch]:
        scanner = ArchiveScanner(file["file_path"], file["source"])
        blocks = scanner.verified_blocks()
        if scanner.verdict != OK and self.options.damaged == "fail":
            raise ValueError(f"damaged archive: {file['file_path']} {scanner.verdict}")
        file_metadata = file | {"verdict": scanner.verdict}
        constants = {
            field.name: pa.scalar(file_metadata.get(field.name), field.type)
            for field in self._schema
        }
        for block in blocks:
            block_columns = block.column_names
            columns = [
                block[name] if name in block_columns else pa.repeat(value, len(block))
                for name, value in constants.items()
            ]
            yield pa.record_batch(columns, schema=self._schema)
        if extra_rows := scanner.oversized + [{}] * (
            scanner.verdict != OK and self.options.damaged == "report"
        ):
            yield pa.RecordBatch.from_pylist(
                [file_metadata | row for row in extra_rows], self._schema
            )


class PruningReader(ArchiveReader):
    """Skips files using pushed-down filters on `name_time` and `file_path`. Enabled by the `prune` option.

    Reference the resulting DataFrame only once, in a single query. Spark 4.1 caches one set of pushed filters per
    `load` of a Python data source, and would reuse it for later queries on a view and for both sides of a self-union.
    """

    def __init__(self, options: ReadOptions, schema: StructType):
        super().__init__(options, schema)
        self._filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for predicate in filters:
            is_supported = type(predicate) in (
                *_FILTER_OPERATORS,
                pushed.IsNull,
                pushed.IsNotNull,
            )
            if is_supported and predicate.attribute in (("name_time",), ("file_path",)):
                self._filters.append(predicate)
            else:
                yield predicate

    def _is_wanted(self, file: dict) -> bool:
        return super()._is_wanted(file) and all(
            _matches_filter(predicate, file[predicate.attribute[0]])
            for predicate in self._filters
        )


def _matches_filter(predicate: Filter, value: object) -> bool:
    if isinstance(predicate, pushed.IsNull):
        return value is None
    if value is None:
        return False
    return isinstance(predicate, pushed.IsNotNull) or _FILTER_OPERATORS[
        type(predicate)
    ](value, predicate.value)
