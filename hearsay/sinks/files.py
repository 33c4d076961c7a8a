"""Writing raw files from tasks.

A file is put together under a hidden name and renamed when it is complete, so readers never see
half of it, a retried task just does the same again, and a rerun replaces it. The dear work, sorting
and compressing, is done beforehand on parts of the file in many tasks. Only the final copy of the
parts into the one file is sequential, and it streams.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from hearsay.functions.columns import sql
from hearsay.functions.names import BZIP2_SUFFIX
from hearsay.runtime import checkpoint, get_parallelism
from hearsay.sources.archive_walk import decompress
from hearsay.sources.files import has_inline_content, spread
from hearsay.storage import Folder, create_file, move_file, read_chunks, resolve

BZIP2_LEVEL = 9
# A larger located file is compressed in ranges of this size, each a bzip2 stream made by its own task.
RANGE_BYTES = 64 << 20

WRITE_RESULT_SCHEMA = "stored_bytes bigint, written_ts timestamp, md5_hash string, source string, error string"
_WRITE_RESULT_ARROW_SCHEMA = pa.schema(
    {"stored_bytes": pa.int64(), "written_ts": pa.timestamp("us", "UTC")}
    | dict.fromkeys(("md5_hash", "source", "error"), pa.string())
)
_PARTS_TYPE = "array<struct<start: bigint, location: string, size: bigint>>"
_NULL_ERROR_EXPR = "string(NULL)"
_WRITE_SPEC_COLUMNS = ["head", "compress_head", "parts", "error", "head_bytes"]


def compress(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """The chunks as one bzip2 stream. Such streams can be joined end to end."""
    stream = bz2.BZ2Compressor(BZIP2_LEVEL)
    yield from map(stream.compress, chunks)
    yield stream.flush()


def write_part(staging: str, chunks: Iterable[bytes]) -> dict:
    """Write the chunks to a new file in the staging folder; returns its `location` and `size`."""
    location = f"{staging}/{uuid.uuid4().hex}"
    with create_file(location) as part:
        return {"location": location, "size": sum(map(part.write, chunks))}


def validate_relative_path(file_path: str) -> None:
    """Refuse a path from the data that could lead out of its folder."""
    if {"", ".", ".."} & set(file_path.split("/")):
        raise OSError(f"not a plain relative path: {file_path}")


def _take_bytes(chunks: Iterator[bytes], count: int) -> Iterator[bytes]:
    while count > 0:
        if (chunk := next(chunks, None)) is None:
            raise OSError(
                f"the file ends {count} bytes earlier than when it was checked"
            )
        yield chunk[:count]
        count -= len(chunk)


def _publish(recipe: dict, folder: str, staging: str) -> dict:
    if recipe["error"]:
        raise OSError(recipe["error"])
    validate_relative_path(recipe["file_path"])
    head = () if recipe["head"] is None else read_chunks(recipe["head"])
    if recipe["head_bytes"] is not None:
        head = _take_bytes(
            decompress(head) if recipe["compress_head"] else head, recipe["head_bytes"]
        )
    parts = (
        read_chunks(part["location"], 0, part["size"]) for part in recipe["parts"] or ()
    )
    checksum = hashlib.md5(usedforsecurity=False)

    def content() -> Iterator[bytes]:
        for chunk in chain(
            compress(head) if recipe["compress_head"] else head,
            chain.from_iterable(parts),
        ):
            checksum.update(chunk)
            yield chunk

    whole = write_part(staging, content())
    target = f"{folder}/{recipe['file_path']}"
    move_file(whole["location"], target)
    system, path = resolve(target)
    return {
        "stored_bytes": whole["size"],
        "written_ts": system.get_file_info(path).mtime_ns // 1000,
        "md5_hash": base64.b64encode(checksum.digest()).decode(),
        "source": target,
    }


def _publish_batches(
    batches: Iterable[pa.RecordBatch], folder: str, staging: str, keep_going: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        outcomes = []
        for row in range(len(batch)):
            recipe = {
                name: batch[name][row].as_py()
                for name in ("file_path", *_WRITE_SPEC_COLUMNS)
            }
            try:
                outcomes.append(_publish(recipe, folder, staging))
            except OSError as error:
                if not keep_going:
                    raise
                outcomes.append({"error": str(error)})
        kept = batch.drop_columns(_WRITE_SPEC_COLUMNS)
        added = pa.RecordBatch.from_pylist(outcomes, _WRITE_RESULT_ARROW_SCHEMA)
        yield pa.record_batch(
            [*kept.columns, *added.columns], [*kept.column_names, *added.column_names]
        )


def publish_files(
    recipes: DataFrame, folder: Folder, staging: str, keep_going: bool = False
) -> DataFrame:
    """Write one file per recipe now, and return the written files.

    A recipe has a `file_path`, the source `head` that opens the file (compressed if `compress_head`),
    the `parts` to copy after it, and the `error` of an earlier step; the last three may be null. Other
    columns are passed on, followed by those of `OUTCOME_SCHEMA`. With `keep_going`, a file that can't
    be written gets an `error` and doesn't fail the job. A recipe with `head_bytes` takes only so many
    bytes of its head, which is first decompressed if `compress_head`.
    """
    if "head_bytes" not in recipes.columns:
        recipes = recipes.withColumn("head_bytes", expr("bigint(NULL)"))
    schema = StructType(
        [
            *recipes.drop(*_WRITE_SPEC_COLUMNS).schema,
            *StructType.fromDDL(WRITE_RESULT_SCHEMA),
        ]
    )
    publish = partial(
        _publish_batches, folder=folder.location, staging=staging, keep_going=keep_going
    )
    return checkpoint(recipes.mapInArrow(publish, schema))


def _compress_ranges(
    batches: Iterable[pa.RecordBatch], staging: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ranges = batch.to_pylist()
        for piece in ranges:
            try:
                chunks = read_chunks(piece["location"], piece["start"], piece["size"])
                piece.update(write_part(staging, compress(chunks)))
            except OSError as error:
                piece["error"] = str(error)
        yield pa.RecordBatch.from_pylist(ranges, batch.schema)


def _build_range_compressed_specs(
    files: DataFrame, staging: str, range_bytes: int
) -> DataFrame:
    """Recipes for large located files, whose ranges are compressed side by side."""
    starts = expr(f"explode(sequence(0, stored_bytes - 1, {range_bytes}))")
    extent = sql(
        location="source",
        size=f"least({range_bytes}, stored_bytes - start)",
        error=_NULL_ERROR_EXPR,
    )
    ranges = files.withColumn("start", starts).select("file_path", "start", *extent)
    compressed = (
        ranges.repartition(get_parallelism(files.sparkSession), "file_path", "start")
        .mapInArrow(partial(_compress_ranges, staging=staging), ranges.schema)
        .groupBy("file_path")
        .agg(
            *sql(
                parts="sort_array(collect_list(struct(start, location, size)))",
                error="min(error)",
            )
        )
    )
    return files.join(compressed, "file_path")


def copy_files(
    files: DataFrame,
    path: str,
    keep_going: bool = False,
    range_bytes: int = RANGE_BYTES,
    largest: int | None = None,
) -> DataFrame:
    """Write each file of a set to its `file_path` under `path`, as bzip2 where `compress` is true.

    Returns the rows with `stored_bytes` and `source` now describing the copies, plus `md5_hash`
    and `error`. The originals are left alone. Naming the size of the `largest` file spares a search for large ones.
    """
    folder = Folder(files.sparkSession, path)
    as_one_piece = sql(
        head="source",
        compress_head="compress",
        parts=f"CAST(NULL AS {_PARTS_TYPE})",
        error=_NULL_ERROR_EXPR,
    )
    recipes = files.select("*", *as_one_piece)
    with folder.staging() as staging:
        is_large = expr(f"compress AND stored_bytes > {range_bytes}")
        may_be_large = not has_inline_content(files) and (
            largest is None or largest > range_bytes
        )
        if may_be_large and not files.where(is_large).isEmpty():
            in_ranges = _build_range_compressed_specs(
                files.where(is_large), staging, range_bytes
            )
            recipes = recipes.where(~is_large).unionByName(
                in_ranges, allowMissingColumns=True
            )
        return publish_files(
            spread(recipes).drop("stored_bytes", "source"), folder, staging, keep_going
        )


def copy_valid_prefixes(files: DataFrame, path: str) -> DataFrame:
    """Like `copy_files`, for just the first `intact_bytes` of each archive's uncompressed content.

    The bytes are streamed and never become rows, so records may have any length.
    """
    folder = Folder(files.sparkSession, path)
    is_compressed = f"endswith(file_path, '{BZIP2_SUFFIX}')"
    as_one_piece = sql(
        compress_head=is_compressed,
        parts=f"CAST(NULL AS {_PARTS_TYPE})",
        error=_NULL_ERROR_EXPR,
    )
    as_head = {"source": "head", "intact_bytes": "head_bytes"}
    recipes = spread(files.select("file_path", *as_head, *as_one_piece))
    with folder.staging() as staging:
        return publish_files(recipes.withColumnsRenamed(as_head), folder, staging)
