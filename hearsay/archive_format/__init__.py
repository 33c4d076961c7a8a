"""The `gsp` archive data source, for `spark.read`, `spark.readStream`, `df.write`, `df.writeStream` and SQL.

    register(spark)
    spark.sql("CREATE TEMPORARY VIEW january USING gsp OPTIONS (path '/data', start '2025-01-01', end '2025-02-01')")
    spark.sql("SELECT record FROM january WHERE length(record) > 200").write.format("gsp").mode("append").save("/out")

Paths without a scheme are treated as local, because Python data sources can't access Spark's default file system.
See `ReadOptions` and `ArchiveWriter` for the supported options.
"""

from __future__ import annotations

from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource
from pyspark.sql.types import StructType

from hearsay.archive_format.arrivals import ArchiveStreamReader
from hearsay.archive_format.reading import (
    SCHEMAS,
    ArchiveReader,
    PruningReader,
    ReadOptions,
)
from hearsay.archive_format.writing import ArchiveStreamWriter, ArchiveWriter
from hearsay.runtime import get_parallelism
from hearsay.storage import Folder

FORMAT = "gsp"
_registered: WeakSet[SparkSession] = WeakSet()


class ArchiveSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMAS[ReadOptions.parse(self.options).emit]

    def reader(self, schema: StructType) -> ArchiveReader:
        options = ReadOptions.parse(self.options)
        return (PruningReader if options.prune else ArchiveReader)(options, schema)

    def streamReader(self, schema: StructType) -> ArchiveStreamReader:
        return ArchiveStreamReader(
            ArchiveReader(ReadOptions.parse(self.options), schema)
        )

    def writer(self, schema: StructType, overwrite: bool) -> ArchiveWriter:
        return ArchiveWriter(self.options, schema, overwrite)

    def streamWriter(self, schema: StructType, overwrite: bool) -> ArchiveStreamWriter:
        if overwrite:
            raise ValueError("a stream can only append to archives")
        return ArchiveStreamWriter(self.options, schema)


def register(spark: SparkSession) -> None:
    """Register the data source with the session and enable filter pushdown for Python data sources."""
    if spark not in _registered:
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
        spark.dataSource.register(ArchiveSource)
        _registered.add(spark)


def _source_options(spark: SparkSession, path: str) -> dict[str, object]:
    register(spark)
    return {
        "path": Folder(spark, path).location,
        "format": FORMAT,
        "minPartitions": get_parallelism(spark),
    }


def load_archives(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Read an archive file or directory, with `minPartitions` defaulting to the session's parallelism."""
    return spark.read.load(**_source_options(spark, path) | options)


def stream_archives(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Stream a directory's archives as file-set rows. A file is re-emitted whenever its size or mtime changes."""
    return spark.readStream.load(
        **_source_options(spark, path) | {"emit": "files"} | options
    )


def save_archives(
    records_df: DataFrame, path: str, mode: str = "append", **options: object
) -> None:
    """Write records as archives using the `gsp` data source."""
    records_df.write.save(
        mode=mode, **_source_options(records_df.sparkSession, path) | options
    )
