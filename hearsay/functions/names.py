"""Archive file names: `frames-YYYYMMDDHHMM[-part].gsp[.bz2]`."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    length,
    lit,
    lpad,
    regexp_replace,
    substring_index,
    translate,
)

from hearsay.functions.clock import SECONDS_PER_DAY, Rotation, floor_time, minute_text
from hearsay.functions.columns import built_once

FILE_NAME_PREFIX = "frames-"
PLAIN_SUFFIX = ".gsp"
BZIP2_SUFFIX = ".bz2"
COMPRESSED_SUFFIX = PLAIN_SUFFIX + BZIP2_SUFFIX
# Path prefix for finalized archives, used in the data folder, the bucket and the repository.
PUBLISHED_PREFIX = "daily/"
# Path prefix for the in-progress archive of a collector that appends to files.
OPEN_PREFIX = "temp/"


def file_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def is_archive_path(path: Column) -> Column:
    return path.endswith(PLAIN_SUFFIX) | path.endswith(COMPRESSED_SUFFIX)


@built_once
def name_time(path: Column | str) -> Column:
    """Parse the timestamp from a file name, returning null if it is missing or invalid."""
    pattern = (
        rf"(?s)\A(?:{FILE_NAME_PREFIX}((?!0000)\d{{4}})(\d\d)(\d\d)(\d\d)(\d\d))?.*"
    )
    return regexp_replace(file_name(path), pattern, "$1-$2-$3T$4:$5:00Z").try_cast(
        "timestamp"
    )


def parse_name_time(path: str) -> datetime | None:
    """Parse one path like `name_time`, but in plain Python, to prune files before creating a DataFrame."""
    match = re.match(
        rf"{FILE_NAME_PREFIX}(\d{{4}})(\d\d)(\d\d)(\d\d)(\d\d)",
        path.rpartition("/")[2],
        re.ASCII,
    )
    try:
        return match and datetime(*map(int, match.groups()), tzinfo=timezone.utc)
    except ValueError:
        return None


def zero_pad(number: Column, width: int) -> Column:
    """Zero-pad a number to at least `width` digits, so that file names sort in numeric order."""
    digits = number.cast("string")
    return lpad(digits, greatest(length(digits), lit(width)), "0")


@built_once
def archive_name(
    opened: Column | str,
    rotation: Rotation,
    compressed: bool = False,
    part: Column | None = None,
) -> Column:
    """Build the file name of an archive whose first record arrived at `opened`.

    The timestamp is truncated to the minute for hourly files and to midnight for daily files.
    `part` distinguishes multiple files in the same period.
    """
    file_time = (
        opened if rotation is Rotation.HOURLY else floor_time(opened, SECONDS_PER_DAY)
    )
    file_id = translate(minute_text(file_time), "- :", "")
    if part is not None:
        file_id = concat(file_id, lit("-"), part)
    return concat(
        lit(FILE_NAME_PREFIX),
        file_id,
        lit(COMPRESSED_SUFFIX if compressed else PLAIN_SUFFIX),
    )
