"""Write records to byte-exact archive files."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)

from hearsay.functions.framing import HEADER, frame
from hearsay.functions.names import BZIP2_SUFFIX
from hearsay.runtime import get_parallelism
from hearsay.sinks.files import compress, publish_files, write_part
from hearsay.storage import Folder

_PART_SCHEMA = "file_path string, part_no bigint, location string, size bigint"


def iter_frame_buffers(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield each file's frames as zero-copy slices of the Arrow buffer, where they are already contiguous."""
    for batch in filter(len, batches):
        frames = batch["frame"].cast(pa.large_binary())
        _, offset_buffer, data_buffer = frames.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[frames.offset :]
        path_runs = pc.run_end_encode(batch["file_path"])
        start = 0
        for file_path, end in zip(
            path_runs.values.to_pylist(), path_runs.run_ends.to_pylist()
        ):
            yield file_path, data_buffer[offsets[start] : offsets[end]]
            start = end


def _iter_encoded_parts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield this task's part of each file as byte chunks, compressed for `.bz2` files."""
    for file_path, file_buffers in groupby(iter_frame_buffers(batches), itemgetter(0)):
        chunks = map(itemgetter(1), file_buffers)
        yield file_path, (
            compress(chunks) if file_path.endswith(BZIP2_SUFFIX) else chunks
        )


def _write_parts(
    batches: Iterable[pa.RecordBatch], staging: str
) -> Iterator[pa.RecordBatch]:
    part_no = TaskContext.get().partitionId()
    parts = [
        {"file_path": file_path, "part_no": part_no, **write_part(staging, chunks)}
        for file_path, chunks in _iter_encoded_parts(batches)
    ]
    if parts:
        yield pa.RecordBatch.from_pylist(parts)


def _pack_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file_chunks = (
        (file_path, bytes(chunk))
        for file_path, chunks in _iter_encoded_parts(batches)
        for chunk in chunks
    )
    for sort_key, (file_path, chunk) in enumerate(
        file_chunks, TaskContext.get().partitionId() << 32
    ):
        yield pa.record_batch(
            {"file_path": [file_path], "place": [sort_key], "packed": [chunk]}
        )


def _build_sorted_frames(
    records_df: DataFrame, sort_cols: Sequence[Column | str], whole_files: bool = False
) -> DataFrame:
    num_partitions = get_parallelism(records_df.sparkSession)
    if whole_files:
        partitioned_df = records_df.repartition(num_partitions, "file_path")
    else:
        partitioned_df = records_df.repartitionByRange(
            num_partitions, "file_path", *sort_cols
        )
    frame_col = coalesce(frame("record"), lit(b"")).alias("frame")
    return partitioned_df.sortWithinPartitions("file_path", *sort_cols).select(
        "file_path", frame_col
    )


def pack_records(records_df: DataFrame, sort_cols: Sequence[Column | str]) -> DataFrame:
    """Encode the content of each `file_path`, excluding the header, as `packed` chunks for the archive format.

    The format writes each file in a single task, so large files are sorted and compressed in parallel here first.
    """
    packed_df = _build_sorted_frames(records_df, sort_cols).mapInArrow(
        _pack_parts, "file_path string, place bigint, packed binary"
    )
    return packed_df.repartition(
        get_parallelism(records_df.sparkSession), "file_path"
    ).sortWithinPartitions("file_path", "place")


def write_archives(
    records_df: DataFrame,
    path: str,
    sort_cols: Sequence[Column | str],
    append_offsets_df: DataFrame | None = None,
    all_small: bool = False,
) -> DataFrame:
    """Write each `record` to the archive `file_path` under `path`, ordered by `sort_cols`, and return the files.

    Files ending in `.bz2` are compressed. A null record adds no data but ensures that its file is
    created. An existing file is overwritten unless `append_offsets_df` has a row with its `file_path`
    and `kept_bytes`, in which case the records are appended after its first `kept_bytes` bytes.

    Records are range-partitioned by file path and `sort_cols` to handle skew: a file with a third of the
    records is framed, sorted and compressed by a third of the tasks. Set `all_small` if every file is known
    to be small; each file is then processed and published by one task, after a single shuffle.
    """
    spark = records_df.sparkSession
    num_partitions = get_parallelism(spark)
    folder = Folder(spark, path)
    with folder.staging() as staging:
        frames_df = _build_sorted_frames(records_df, sort_cols, whole_files=all_small)
        parts_df = frames_df.mapInArrow(
            partial(_write_parts, staging=staging), _PART_SCHEMA
        )
        part_struct = struct("part_no", "location", "size")
        if all_small:
            specs_df = parts_df.select("file_path", array(part_struct).alias("parts"))
        else:
            parts_by_file = parts_df.repartition(num_partitions, "file_path").groupBy(
                "file_path"
            )
            specs_df = parts_by_file.agg(
                sort_array(collect_list(part_struct)).alias("parts")
            )
        specs_df = specs_df.withColumn("head", lit(HEADER))
        if append_offsets_df is not None:
            specs_df = _prepend_existing_bytes(
                specs_df.join(append_offsets_df, "file_path", "left"), folder
            )
            specs_df = (
                specs_df
                if all_small
                else specs_df.repartition(num_partitions, "file_path")
            )
        compress_head = expr(
            f"head IS NOT NULL AND endswith(file_path, '{BZIP2_SUFFIX}')"
        )
        specs_df = specs_df.withColumns(
            {"compress_head": compress_head, "error": expr("string(NULL)")}
        )
        return publish_files(specs_df, folder, staging).drop("error")


def _prepend_existing_bytes(specs_df: DataFrame, folder: Folder) -> DataFrame:
    existing_part_expr = (
        "struct(-1L AS part_no, existing AS location, kept_bytes AS size)"
    )
    return specs_df.withColumn(
        "existing", concat(lit(f"{folder.location}/"), "file_path")
    ).selectExpr(
        "file_path",
        "if(kept_bytes IS NULL, head, NULL) AS head",
        f"if(kept_bytes IS NULL, parts, array_prepend(parts, {existing_part_expr})) AS parts",
    )
