"""Reconcile the bucket listing with the paths tracked in the repository.

`objects` is the output of `list_objects`, and `tracked` has one row per `tracked_path`. The path is
unique on both sides, so joins on it can't be skewed. Many paths can share a file name, however, so
joins on the file name are pre-aggregated or salted.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    row_number,
    struct,
    try_element_at,
    when,
)

from hearsay.functions.clock import SECONDS_PER_HOUR, hour_start, minute_text, utc_date
from hearsay.functions.columns import evaluate_once, alias_columns, sql
from hearsay.functions.display import parse_size, size_text
from hearsay.functions.names import (
    PUBLISHED_PREFIX,
    FILE_NAME_PREFIX,
    file_name,
    name_time,
)
from hearsay.operators.numbering import number_rows
from hearsay.operators.skew import SaltedJoin, salted_lookup

BASE_URL = "https://store.invalid/archive/"
LATEST_OBJECTS_LIMIT = 50
# Smaller objects contain little more than a header and aren't worth tracking.
MIN_USABLE_BYTES = 1024
# Labels of the file count and total size lines in the repository's summary report.
FILES_LABEL = "annexed files in working tree:"
SIZE_LABEL = "size of annexed files in working tree:"


def list_objects(
    bucket_objects: DataFrame, prefix: str = PUBLISHED_PREFIX, zero_sizes: bool = True
) -> DataFrame:
    """Return the objects under `prefix`, excluding folder markers. Null sizes are filled with 0 by default."""
    object_name = col("object_name")
    objects = bucket_objects.where(
        object_name.startswith(prefix) & ~object_name.endswith("/")
    )
    return objects.fillna(0, "size_bytes") if zero_sizes else objects


def parse_listing(lines: DataFrame) -> DataFrame:
    """Parse the distinct tracked paths from a text listing whose lines contain location flags and a path."""
    space = r"\p{IsWhite_Space}"
    non_space = r"\P{IsWhite_Space}"
    path_matches = regexp_extract_all(
        "line_text", lit(rf"(?s)\A{space}*+{non_space}++{space}++(.*{non_space})")
    )
    return (
        lines.select("line_no", explode(path_matches).alias("tracked_path"))
        .groupBy("tracked_path")
        .agg(*sql(first_line_no="min(line_no)", line_count="count(*)"))
    )


def parse_reports(reports: DataFrame) -> DataFrame:
    """Replace `report_text` with the parsed `total_files` and `total_bytes`. Unparseable values become 0."""

    def extract_value(label: str) -> Column:
        matches = regexp_extract_all(
            "report_text", lit(rf"(?dm)^[^\S\n]*+{re.escape(label)}(.*)")
        )
        return try_element_at(matches, lit(-1))

    total_files = regexp_extract("files", r"^\s*+(\d++)\s*+\z", 1).try_cast("long")
    totals = {"total_files": total_files, "total_bytes": parse_size("size")}
    return (
        reports.withColumns(
            {"files": extract_value(FILES_LABEL), "size": extract_value(SIZE_LABEL)}
        )
        .withColumns(totals)
        .fillna(0, list(totals))
        .drop("report_text", "files", "size")
    )


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return each process's latest repository report and the number of reports it has fetched."""
    latest_reports = reports.groupBy("process_id").agg(
        *sql(
            reports="count(*)",
            last_sync_ts="max(report_ts)",
            report_text="max_by(report_text, struct(report_ts, report_id))",
        )
    )
    return parse_reports(latest_reports).withColumn(
        "size_text", size_text("total_bytes")
    )


def object_url(base_url: str = BASE_URL) -> Column:
    return concat(lit(base_url), "object_name")


def flag_tracked(
    df: DataFrame, tracked: DataFrame, path_col: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` that is true where `path_col` is a tracked path."""
    return (
        df.join(
            tracked.select("tracked_path"), col(path_col) == col("tracked_path"), "left"
        )
        .withColumn(flag_col, isnotnull("tracked_path"))
        .drop("tracked_path")
    )


def get_tracked_by_name(tracked: DataFrame) -> DataFrame:
    """Return one row per tracked `file_name` with its minimum `tracked_path`."""
    return tracked.groupBy(file_name("tracked_path").alias("file_name")).agg(
        *sql(tracked_path="min(tracked_path)")
    )


def find_untracked(
    objects: DataFrame, tracked: DataFrame, any_folder: bool = False
) -> DataFrame:
    """Return the untracked objects, matching on path or, with `any_folder`, on file name."""
    if any_folder:
        with_names = objects.withColumn("file_name", file_name("object_name"))
        joined = salted_lookup(with_names, get_tracked_by_name(tracked), "file_name")
        return joined.where("tracked_path IS NULL").select(*objects.columns)
    return objects.join(tracked, expr("object_name = tracked_path"), "left_anti")


def reconcile_paths(objects: DataFrame, tracked: DataFrame) -> DataFrame:
    """Return every path with its `state`: `both`, `missing` (bucket only) or `orphan` (repository only)."""
    return objects.join(tracked, expr("object_name = tracked_path"), "full").select(
        *sql(
            full_path="coalesce(object_name, tracked_path)",
            state="if(tracked_path IS NULL, 'missing', if(object_name IS NULL, 'orphan', 'both'))",
        ),
        "size_bytes",
    )


def reconcile_file_names(objects: DataFrame, tracked: DataFrame) -> DataFrame:
    """Like `reconcile_paths`, but by file name, so that a file under a year folder still matches."""
    return (
        reconcile_paths(objects, tracked)
        .groupBy(file_name("full_path").alias("file_name"))
        .agg(
            *sql(
                objects="count_if(state != 'orphan')",
                tracked_paths="count_if(state != 'missing')",
                state="""CASE WHEN every(state = 'missing') THEN 'missing'
                              WHEN every(state = 'orphan') THEN 'orphan'
                              WHEN any(state = 'both') THEN 'same_path'
                              ELSE 'other_folder' END""",
                object_bytes="coalesce(sum(size_bytes), 0)",
            )
        )
    )


def compute_sync_status(objects: DataFrame, tracked: DataFrame) -> DataFrame:
    """Return a single-row summary of how much of the bucket is tracked."""
    return reconcile_paths(objects, tracked).agg(
        *sql(
            objects="count_if(state != 'orphan')",
            tracked_paths="count_if(state != 'missing')",
            synced="count_if(state = 'both')",
            missing="count_if(state = 'missing')",
            orphaned="count_if(state = 'orphan')",
            total_bytes="coalesce(sum(size_bytes), 0)",
            missing_bytes="coalesce(sum(size_bytes) FILTER (WHERE state = 'missing'), 0)",
            sync_percent="try_divide(100 * count_if(state = 'both'), count_if(state != 'orphan'))",
        )
    )


def _display_columns(zone_label: str = "") -> list[Column | str]:
    updated_text = concat(minute_text("updated_ts"), lit(zone_label))
    return [
        file_name("object_name").alias("file_name"),
        "size_bytes",
        *alias_columns(
            size_text=size_text("size_bytes", gigabyte_decimals=2),
            updated_text=updated_text,
        ),
    ]


def _top_by_name(objects: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` objects by descending name, with `list_position`. Each task keeps only `limit` rows."""
    name_desc = desc("object_name")
    return (
        objects.orderBy(name_desc)
        .limit(limit)
        .withColumn("list_position", row_number().over(Window.orderBy(name_desc)))
    )


def get_latest_objects(
    objects: DataFrame, limit: int = LATEST_OBJECTS_LIMIT
) -> DataFrame:
    """Return the latest objects by name, each with the total count and size of all objects."""
    totals = objects.agg(
        struct(*sql(total_objects="count(*)", total_bytes="sum(size_bytes)"))
    ).scalar()
    return (
        _top_by_name(objects, limit)
        .withColumn("totals", totals)
        .select("list_position", "object_name", *_display_columns(), "totals.*")
    )


def find_missing_objects(
    objects: DataFrame,
    tracked: DataFrame,
    limit: int | None = None,
    any_folder: bool = False,
) -> DataFrame:
    """Return the untracked objects, ranked by descending name. `total_missing` is the count before `limit`."""
    missing = find_untracked(objects, tracked, any_folder).select(
        "object_name", "size_bytes", "updated_ts"
    )
    if limit is None:
        ranked, total_missing = number_rows(
            missing, [desc("object_name")], "list_position"
        )
    else:
        ranked = _top_by_name(missing, limit)
        total_missing = missing.count()
    position_col, total_col = sql(
        list_position="bigint(list_position)", total_missing=f"{total_missing}L"
    )
    return ranked.select("object_name", position_col, *_display_columns(), total_col)


def build_catalogue(
    objects: DataFrame, tracked: DataFrame, base_url: str = BASE_URL
) -> DataFrame:
    """Format every object for the public file list."""
    return flag_tracked(objects, tracked, "object_name", "is_tracked").select(
        "object_name",
        *_display_columns(zone_label=" UTC"),
        object_url(base_url).alias("url"),
        *sql(md5_short="coalesce(nullif(left(md5_hash, 8), ''), 'N/A')"),
        "is_tracked",
    )


def _target_path() -> Column:
    """Return an object's repository path: under the year in its file name, falling back to its bucket path."""
    base_name = file_name("object_name")
    year = regexp_extract(base_name, rf"{FILE_NAME_PREFIX}(\d{{4}})", 1)
    return when(
        year != "", concat(lit(PUBLISHED_PREFIX), year, lit("/"), base_name)
    ).otherwise(col("object_name"))


def _plan_targets(
    selected: DataFrame, objects: DataFrame, tracked: DataFrame, base_url: str
) -> DataFrame:
    """Return the URL, target path and `already_tracked` flag for the `selected` subset of `objects`."""
    plan_cols = [
        "object_name",
        "size_bytes",
        *alias_columns(url=object_url(base_url), target_path=_target_path()),
    ]
    salted_join = SaltedJoin.of(objects.select(*plan_cols), "target_path")
    tracked_targets = tracked.selectExpr(
        "tracked_path AS target_path", "true AS is_known"
    )
    return salted_join.look_up(selected.select(*plan_cols), tracked_targets).selectExpr(
        "object_name",
        "size_bytes",
        "url",
        "target_path",
        "is_known IS NOT NULL AS already_tracked",
    )


def plan_missing(
    objects: DataFrame,
    tracked: DataFrame,
    limit: int | None = None,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Return URLs and target paths for untracked objects of at least `MIN_USABLE_BYTES`, or the latest `limit`."""
    missing = find_untracked(
        objects.where(col("size_bytes") >= MIN_USABLE_BYTES), tracked
    )
    if limit is not None:
        missing = _top_by_name(missing, limit)
    return _plan_targets(missing, objects, tracked, base_url)


def plan_requested(
    requests: DataFrame,
    objects: DataFrame,
    tracked: DataFrame,
    prefix: str = PUBLISHED_PREFIX,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Resolve each request to its full object name and, if the object is `found`, its URL and target path."""
    raw_name = col("requested_name")
    full_name = when(raw_name.startswith(prefix), raw_name).otherwise(
        concat(lit(prefix), raw_name)
    )
    requested = requests.select("request_id", full_name.alias("object_name"))
    matched = objects.join(
        requested.select("object_name").distinct(), "object_name", "left_semi"
    )
    return salted_lookup(
        requested, _plan_targets(matched, objects, tracked, base_url), "object_name"
    ).selectExpr(
        "request_id",
        "object_name",
        "url IS NOT NULL AS found",
        "size_bytes",
        "url",
        "target_path",
        "already_tracked",
    )


def compute_location_stats(
    tracked: DataFrame, files: DataFrame, bucket_objects: DataFrame
) -> DataFrame:
    """Return a single row with the counts of local and remote-only tracked files and their total size."""
    local = files.select(
        *sql(tracked_path="file_path", is_local="NOT is_link AND source IS NOT NULL"),
        "stored_bytes",
    )
    remote = bucket_objects.selectExpr("object_name AS tracked_path", "size_bytes")
    return (
        tracked.join(local, "tracked_path", "left")
        .join(remote, "tracked_path", "left")
        .agg(
            *sql(
                total_files="count(*)",
                local_files="count_if(is_local)",
                remote_files="count(*) - count_if(is_local)",
                total_bytes="coalesce(sum(coalesce(stored_bytes, size_bytes)), 0)",
            )
        )
    )


def get_syncer_status(reports: DataFrame, location_stats: DataFrame) -> DataFrame:
    """Return each process's latest report with the current file counts from `compute_location_stats`."""
    counts = location_stats.select(struct("local_files", "remote_files")).scalar()
    latest_reports = get_latest_reports(reports)
    return latest_reports.withColumn("counts", counts).select(
        *latest_reports.columns, "counts.*"
    )


def _with_name_time(df: DataFrame, path_col: str) -> DataFrame:
    return df.withColumn("name_time", evaluate_once(name_time(path_col))).where(
        "name_time IS NOT NULL"
    )


def find_coverage_gaps(objects: DataFrame) -> DataFrame:
    """Find the gaps between covered hours. An hour is covered if it has an object of at least `MIN_USABLE_BYTES`."""
    hourly_coverage = (
        _with_name_time(objects, "object_name")
        .groupBy(hour_start("name_time").alias("hour"))
        .agg(
            *sql(
                is_covered=f"max(size_bytes) >= {MIN_USABLE_BYTES}", objects="count(*)"
            )
        )
    )
    # These unpartitioned windows process one row per hour, so they scale with the time range, not the data volume.
    return (
        hourly_coverage.withColumn(
            "undersized", expr("sum(if(is_covered, 0, objects)) OVER (ORDER BY hour)")
        )
        .where("is_covered")
        .select(
            *sql(
                gap_start=f"timestamp_seconds(lag(unix_seconds(hour)) OVER (ORDER BY hour) + {SECONDS_PER_HOUR})",
                gap_end="hour",
                missing_hours=f"(unix_seconds(hour) - lag(unix_seconds(hour)) OVER (ORDER BY hour)) div {SECONDS_PER_HOUR} - 1",
                undersized_objects="undersized - lag(undersized) OVER (ORDER BY hour)",
            )
        )
        .where("missing_hours > 0")
    )


def compute_storage_growth(objects: DataFrame, tracked: DataFrame) -> DataFrame:
    """Sum objects and bytes per file name date, both overall and for file names not tracked in any folder."""
    totals_by_name = objects.groupBy(file_name("object_name").alias("file_name")).agg(
        *sql(objects="count(*)", size_bytes="sum(size_bytes)")
    )
    return (
        _with_name_time(totals_by_name, "file_name")
        .join(
            get_tracked_by_name(tracked).selectExpr("file_name", "true AS is_tracked"),
            "file_name",
            "left",
        )
        .groupBy(utc_date("name_time").alias("name_day"))
        .agg(
            *sql(
                objects="sum(objects)",
                day_bytes="sum(size_bytes)",
                untracked_objects="sum(if(is_tracked, 0, objects))",
                untracked_bytes="sum(if(is_tracked, 0, size_bytes))",
            )
        )
        .withColumn("cumulative_bytes", expr("sum(day_bytes) OVER (ORDER BY name_day)"))
        .select(
            "name_day",
            "objects",
            "day_bytes",
            "cumulative_bytes",
            "untracked_objects",
            "untracked_bytes",
        )
    )
