"""Adapters that convert data from external systems to the collector's table schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, from_json, lit, struct, to_json

from hearsay.functions.columns import sql
from hearsay.operators.numbering import number_rows
from hearsay.sources.archives import with_md5
from hearsay.sources.files import FILE_VERSION_COLUMNS, list_folder

# Schema of Spark's Kafka source with `includeHeaders` enabled.
KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int,"
    " headers array<struct<key: string, value: binary>>"
)
# Schema of the JSON key in records published by Hearsay.
_DELIVERY_METADATA_SCHEMA = (
    "delivery_seq bigint, arrival_micros bigint, sent_micros bigint"
)
_KAFKA_SORT_COLUMNS = ("timestamp", "partition", "offset")
_FILE_TO_OBJECT_COLUMNS = {
    "file_path": "object_name",
    "stored_bytes": "size_bytes",
    "modified_ts": "updated_ts",
}


def list_bucket(
    spark: SparkSession,
    path: str,
    prefix: str = "",
    checksums: bool = False,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """List the objects in a bucket or directory whose names start with `prefix`, as `BUCKET_OBJECTS` rows.

    If `checksums` is false, no object is read and `md5_hash` is null. Otherwise, each object is read unless
    the `earlier` listing has its checksum for the same size and modification time.
    """
    files_df = list_folder(spark, path, prefix.rpartition("/")[0]).where(
        col("file_path").startswith(prefix)
    )
    if not checksums:
        files_df = files_df.withColumn("md5_hash", expr("string(NULL)"))
    elif earlier is None:
        files_df = with_md5(files_df, "md5_hash")
    else:
        known_md5_df = earlier.select(
            *sql(**_FILE_TO_OBJECT_COLUMNS, known_md5="nullif(md5_hash, '')")
        )
        joined_df = files_df.join(
            known_md5_df, FILE_VERSION_COLUMNS, "left"
        ).withColumn("source", expr("if(known_md5 IS NULL, source, NULL)"))
        files_df = with_md5(joined_df, "read_md5").withColumn(
            "md5_hash", coalesce("known_md5", "read_md5")
        )
    return files_df.select(*_FILE_TO_OBJECT_COLUMNS, "md5_hash").withColumnsRenamed(
        _FILE_TO_OBJECT_COLUMNS
    )


def read_listing_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain-text file listing as `TRACKED_LINES` rows. Line numbers are not consecutive."""
    lines_df = spark.read.text(str(path), lineSep="\n")
    return lines_df.select(
        *sql(line_no="monotonically_increasing_id()", line_text="value")
    )


def records_from_feed(feed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build the Kafka `key`, `value` and `headers` for each delivery.

    Headers with a null name are dropped because the broker does not accept them.
    """
    metadata_cols = sql(
        delivery_seq="seq",
        arrival_micros="unix_micros(arrival_ts)",
        sent_micros="unix_micros(sent_ts)",
    )
    named_headers = "filter(coalesce(headers, array()), h -> h.header_name IS NOT NULL)"
    headers = f"transform({named_headers}, h -> struct(h.header_name AS key, binary(h.header_value) AS value))"
    key = to_json(struct(*metadata_cols)).cast("binary")
    return feed_df.select(
        key.alias("key"), *sql(value="body", headers=headers), *passthrough_cols
    )


def _parse_kafka_records(records_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    parsed_df = records_df.withColumn(
        "stamp", from_json(col("key").cast("string"), _DELIVERY_METADATA_SCHEMA)
    )
    header_expr = "struct(h.key AS header_name, string(h.value) AS header_value)"
    return parsed_df.select(
        *sql(
            seq="stamp.delivery_seq",
            arrival_ts="coalesce(timestamp_micros(stamp.arrival_micros), `timestamp`)",
            sent_ts="timestamp_micros(stamp.sent_micros)",
            headers=f"transform(coalesce(headers, array()), h -> {header_expr})",
            body="value",
        ),
        *passthrough_cols,
    )


def feed_from_records(records_df: DataFrame, fallback_seq: str = "offset") -> DataFrame:
    """Convert `KAFKA_RECORD_SCHEMA` rows to `FEED` rows.

    Records from other producers use the broker timestamp and take `seq` from the `fallback_seq` column.
    """
    return (
        _parse_kafka_records(records_df, fallback_seq)
        .withColumn("seq", coalesce("seq", fallback_seq))
        .drop(fallback_seq)
    )


def unpack_records(records_df: DataFrame) -> DataFrame:
    """Return `FEED` rows with their Kafka timestamp, partition and offset. `seq` is null for other producers."""
    keyed_df = (
        records_df
        if "key" in records_df.columns
        else records_df.withColumn("key", lit(None))
    )
    return _parse_kafka_records(keyed_df, *_KAFKA_SORT_COLUMNS)


def fill_seq(unpacked_df: DataFrame, after: int = 0) -> DataFrame:
    """Fill null `seq` values in a batch from `unpack_records` and return `FEED` rows. Sorts only if any are null.

    A timestamp, partition and offset cannot be packed into one number, so `seq` is the row number in that
    order, starting at `after + 1`. `KafkaBridge` carries the count across the micro-batches of a stream.
    """
    if not unpacked_df.where("seq IS NULL").isEmpty():
        numbered_df, _ = number_rows(unpacked_df, _KAFKA_SORT_COLUMNS, "place", after)
        unpacked_df = numbered_df.withColumn("seq", coalesce("seq", "place")).drop(
            "place"
        )
    return unpacked_df.drop(*_KAFKA_SORT_COLUMNS)


def feed_from_kafka(records_df: DataFrame, after: int = 0) -> DataFrame:
    """Like `feed_from_records`, for a batch from one topic that may have multiple partitions; see `fill_seq`."""
    return fill_seq(unpack_records(records_df), after)
