"""Recover orphaned archives that a stopped collector left open in `temp/` and stage them for upload."""

from __future__ import annotations

import re
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from hearsay.functions.columns import sql
from hearsay.functions.names import (
    BZIP2_SUFFIX,
    OPEN_PREFIX,
    PLAIN_SUFFIX,
    PUBLISHED_PREFIX,
    FILE_NAME_PREFIX,
)
from hearsay.operators.lookups import broadcast_if_small
from hearsay.runtime import checkpoint, checkpoint_and_count, checkpoint_measuring
from hearsay.sinks.files import copy_files, copy_valid_prefixes
from hearsay.sinks.tables import COMMIT_NO_COLUMN, AppendTable
from hearsay.sources.archive_walk import OK
from hearsay.sources.archives import audit_archives
from hearsay.sources.files import FILE_VERSION_COLUMNS

RECOVERY_SCHEMA = (
    "file_path string, stored_bytes bigint, modified_ts timestamp, verdict string, records bigint,"
    " intact_bytes bigint, target_path string, renamed boolean"
)
_ORPHANED_PATH_PATTERN = (
    rf"\A{OPEN_PREFIX}({FILE_NAME_PREFIX}[^/]*){re.escape(PLAIN_SUFFIX)}\z"
)


def _assign_target_paths(audits: DataFrame, existing_names: DataFrame) -> DataFrame:
    """Assign each file with records a `target_path` that doesn't collide with `existing_names`, compressed or not."""
    reserved_paths = existing_names.select(
        regexp_replace("name", rf"{re.escape(BZIP2_SUFFIX)}\z", "").alias("wish")
    ).distinct()
    stem = concat(
        lit(PUBLISHED_PREFIX), regexp_extract("file_path", _ORPHANED_PATH_PATTERN, 1)
    )
    needs_path = expr("records > 0 AND target_path IS NULL")
    initial_columns = sql(
        intact_bytes="archive_bytes - unread_bytes", target_path="string(NULL)"
    )
    plan = checkpoint(
        audits.select(*FILE_VERSION_COLUMNS, "verdict", "records", *initial_columns)
    )
    for attempt in count():
        candidate_path = when(
            needs_path,
            concat(stem, lit(f"-stranded{attempt}" * bool(attempt) + PLAIN_SUFFIX)),
        )
        used_paths = (
            reserved_paths.union(plan.select("target_path"))
            .distinct()
            .withColumn("is_used", lit(True))
        )
        candidates = plan.withColumn("wish", candidate_path).join(
            used_paths, "wish", "left"
        )
        assigned = candidates.withColumn(
            "target_path", expr("coalesce(target_path, if(is_used, NULL, wish))")
        )
        plan, metrics = checkpoint_measuring(
            assigned.select(*plan.columns), waiting=count_if(needs_path)
        )
        if not metrics["waiting"]:
            return plan.withColumn(
                "renamed", col("target_path") != concat(stem, lit(PLAIN_SUFFIX))
            )


def finalize_orphaned_archives(
    files: DataFrame, bucket_objects: DataFrame, data_folder: str
) -> DataFrame:
    """Finalize the open archives in a data folder's `files`, and return one row per archive processed in any run.

    Each archive's complete records are written to a pending file in `daily/`, under a name that is unused in both
    the folder and the bucket. Damaged originals are copied to `quarantine/`, and all originals are left in place.
    Target names are committed to `handovers/` before any file is written, so a rerun resumes with the same names.
    """
    spark = files.sparkSession
    planned_table = AppendTable(spark, f"{data_folder}/handovers", RECOVERY_SCHEMA)
    completed_table = AppendTable(spark, f"{data_folder}/handed_over", RECOVERY_SCHEMA)
    orphaned = files.where("NOT is_link AND source IS NOT NULL").where(
        col("file_path").rlike(_ORPHANED_PATH_PATTERN)
    )
    existing_names = files.selectExpr("file_path AS name").union(
        bucket_objects.select("object_name")
    )
    unplanned = audit_archives(
        orphaned.join(planned_table.read(), FILE_VERSION_COLUMNS, "left_anti")
    )
    planned_table.append(
        _assign_target_paths(
            unplanned, existing_names.union(planned_table.read().select("target_path"))
        )
    )

    pending, pending_count = checkpoint_and_count(
        planned_table.read().join(
            completed_table.read(), FILE_VERSION_COLUMNS, "left_anti"
        )
    )
    if pending_count:
        sources = orphaned.join(
            broadcast_if_small(pending, pending_count), FILE_VERSION_COLUMNS
        )
        damaged = sources.where(f"verdict != '{OK}'").withColumn("compress", lit(False))
        copy_files(damaged, f"{data_folder}/quarantine")
        copy_valid_prefixes(
            sources.where("records > 0").withColumn("file_path", col("target_path")),
            data_folder,
        )
        completed_table.append(pending)
    return completed_table.read().drop(COMMIT_NO_COLUMN)
