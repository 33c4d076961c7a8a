"""Drain the upload backlog of a table-backed data folder."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from hearsay.functions.columns import sql
from hearsay.jobs.uploader import Uploader
from hearsay.operators.uploads import find_pending_files
from hearsay.runtime import checkpoint, materialize_to_parquet
from hearsay.sinks.files import compress
from hearsay.sinks.tables import KeyedTable
from hearsay.sources.files import from_table, spread
from hearsay.sources.tables import ARCHIVE_FILES


class TableBackedFolder(KeyedTable):
    """A data folder stored as an `ARCHIVE_FILES` table, with atomic commits and soft deletes."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, f"{ARCHIVE_FILES.schema}, is_gone boolean", ["file_path"]
        )

    def seed(self, archive_files: DataFrame) -> TableBackedFolder:
        """Initialize the folder from `archive_files` if it does not exist yet."""
        if not self.log.newest():
            self.append(archive_files)
        return self

    def files(self) -> DataFrame:
        return from_table(self.current().where("is_gone IS NOT TRUE"))


def drain_backlog(folder: TableBackedFolder, uploader: Uploader) -> None:
    """Attempt to upload each pending file once, then reduce the folder's size.

    Published files, which are tracked by that point, are replaced with links that have no content.
    Uncompressed files that failed to upload are replaced with compressed copies, so the backlog uses less
    space and is compressed only once. Both updates are derived from the uploader's tables, so the next run
    recovers from a failure between the upload and the update.
    """

    @arrow_udf("binary")
    def compress_udf(contents: pa.Array) -> pa.Array:
        return pa.array(
            [b"".join(compress([content])) for content in contents.to_pylist()],
            pa.binary(),
        )

    files, _ = materialize_to_parquet(folder.files())
    uploader.upload(files)
    pending = find_pending_files(files)
    unsent = checkpoint(uploader.upload(files, dry_run=True))
    published = pending.drop("source").join(unsent, "file_path", "left_anti")
    to_compress = unsent.where("action = 'compress' AND error_text IS NULL").select(
        "file_path"
    )

    links = published.select(
        "modified_ts", *sql(file_path="object_name", is_link="true")
    )
    compressed_files = spread(pending.join(to_compress, "file_path")).select(
        "modified_ts",
        *sql(file_path="object_name", is_link="false"),
        compress_udf("source").alias("file_content"),
    )
    tombstones = (
        published.where("action = 'compress'")
        .select("file_path")
        .union(to_compress)
        .withColumn("is_gone", lit(True))
    )
    folder.upsert(
        links.unionByName(compressed_files, allowMissingColumns=True).unionByName(
            tombstones, allowMissingColumns=True
        )
    )
