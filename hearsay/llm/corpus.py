"""Text corpus table definitions, document keys, and helpers for materialising intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from hearsay.runtime import get_shared_dir, with_session_conf
from hearsay.sources.tables import Table
from hearsay.storage import Folder

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
BENCHMARK = Table("benchmark", "item_id bigint, text string")
PAGES = Table("pages", "page_id bigint, url string, html string")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)

NULL_ID_SENTINEL = 2**63 - 1
KEY_TYPE = "struct<id: bigint, fingerprint: bigint>"

Materializer = Callable[..., DataFrame]


def document_key() -> Column:
    """Build a key that sorts by `doc_id` and distinguishes rows even when ids are null or duplicated.

    Rows share a key only if both their id and text are equal.
    """
    return expr(
        f"struct(coalesce(bigint(doc_id), {NULL_ID_SENTINEL}L) AS id, xxhash64(coalesce(text, '')) AS fingerprint)"
    )


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return each document's `key` and its columns nested in a `row` struct to avoid name collisions."""
    return documents.select(document_key().alias("key"), struct("*").alias("row"))


def valid_utf8_text() -> Column:
    """Return the text column with invalid UTF-8 replaced, so tasks can safely decode it."""
    return expr("make_valid_utf8(coalesce(text, '')) AS text")


def with_shuffle_cleanup(
    rows: DataFrame, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Prepare `rows` for a single action that deletes its shuffle files without waiting for garbage collection."""
    return with_session_conf(
        rows,
        {
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
            **(settings or {}),
        },
    )


def _write(
    rows: DataFrame,
    path: str,
    *folders_by: str,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    with_shuffle_cleanup(rows, settings).write.partitionBy(*folders_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise(rows: DataFrame) -> DataFrame:
    """Write `rows` to a table in the shared directory and read it back. The table is kept until the application exits."""
    spark = rows.sparkSession
    return _write(
        rows, Folder(spark, get_shared_dir(spark)).reserve_until_exit("hearsay-table-")
    )


@contextmanager
def workspace(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> Iterator[Materializer]:
    """Yield a function like `materialise` that also accepts partition columns. Its tables are deleted on exit."""
    table_ids = count()
    with Folder(spark, get_shared_dir(spark)).staging() as staging_dir:
        yield lambda rows, *folders_by: _write(
            rows, f"{staging_dir}/{next(table_ids)}", *folders_by, settings=settings
        )
