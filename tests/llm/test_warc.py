"""Tests for the WARC archive. All pages and bundle corruption are synthetic."""

import io
import random
import struct
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark.sql.functions import col

from hearsay.llm.corpus import PAGES
from hearsay.llm.warc import WarcArchive, resolve_revisits
from hearsay.operators import lookups
from tests.llm.texts import make_random_text
from tests.support.tables import assert_rows_equal, frame, collect_tuples

FETCH_TIME = datetime(2025, 1, 6, tzinfo=timezone.utc)


def make_pages_df(spark, rows):
    conflicting_exprs = (
        f"7 AS {name}" for name in ("payload", "digest", "record_id", "size")
    )
    return (
        frame(spark, PAGES.schema, rows)
        .selectExpr("*", *conflicting_exprs)
        .repartition(2)
    )


@pytest.fixture
def archive(spark, tmp_path):
    rng = random.Random(16)
    rows = [
        (i, f"http://example.org/{i}", make_random_text(rng, 100)) for i in range(200)
    ]
    archive = WarcArchive(spark, tmp_path)
    archive.write(
        make_pages_df(spark, rows), FETCH_TIME, frame_bytes=3_000, bundle_bytes=20_000
    )
    return archive


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_pages_round_trip_and_duplicates_become_revisit_records(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", broadcast_rows)
    large_html = "é" * 50
    small_html = "x" * 99
    nested_warc = "WARC/1.1\r\nContent-Length: 1\r\n\r\n" * 40_000
    responses = [
        (3, "u", large_html),
        (3, "u", large_html),
        (5, None, small_html),
        (6, "u", small_html),
        (7, "a\r\nb é", None),
    ]
    responses += [(8, "", ""), (None, "u", nested_warc)]
    revisits = [
        (None, "u", large_html),
        *((i, f"u{i}", large_html) for i in range(10, 400)),
    ]
    archive = WarcArchive(spark, tmp_path)
    archive.write(make_pages_df(spark, responses + revisits), frame_bytes=2_000)

    restored_df = resolve_revisits(archive.read(), col("payload"))
    expected = [
        (page_id, (html or "").encode(), "response", None)
        for page_id, _, html in responses
    ]
    expected += [
        (page_id, large_html.encode(), "revisit", 3) for page_id, *_ in revisits
    ]
    assert_rows_equal(
        restored_df.select("page_id", "content", "record_type", "refers_to"), expected
    )
    assert_rows_equal(
        archive.read().where("page_id IN (5, 7)").select("url"),
        [("about:blank",), ("a%0D%0Ab%20%C3%A9",)],
    )


def test_bundles_use_seekable_zstandard_format(archive, tmp_path):
    bundles = list((tmp_path / "bundles").iterdir())
    num_records = 0
    for bundle in bundles:
        bundle_data = bundle.read_bytes()
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(io.BytesIO(bundle_data), read_across_frames=True)
            .read()
        )
        num_frames, _, magic = struct.unpack("<IBI", bundle_data[-9:])
        seek_table_size = 8 + 8 * num_frames + 9
        compressed_sizes, decompressed_sizes = zip(
            *struct.iter_unpack("<II", bundle_data[8 - seek_table_size : -9])
        )
        assert (magic, sum(compressed_sizes), sum(decompressed_sizes)) == (
            0x8F92EAB1,
            len(bundle_data) - seek_table_size,
            len(decompressed),
        )

        index_df = archive.index().where(col("bundle") == bundle.name)
        for record_id, frame_index, offset, length in collect_tuples(
            index_df.select("record_id", "frame", "offset", "length")
        ):
            record = decompressed[sum(decompressed_sizes[:frame_index]) + offset :][
                :length
            ]
            header_prefix = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{record_id}>\r\nWARC-Date: 2025-01-06T00:"
            assert record.startswith(header_prefix.encode()) and record.endswith(
                b"\r\n\r\n"
            )
            num_records += 1
    assert len(bundles) > 2 and num_records == 200


def test_lookup_reads_only_requested_frames(archive, tmp_path):
    requested_df = archive.index().where("frame = 1")
    for bundle in (tmp_path / "bundles").iterdir():
        bundle_data = bundle.read_bytes()
        bundle.write_bytes(bundle_data[:100] + bytes(8) + bundle_data[108:])
    assert_rows_equal(
        archive.read(requested_df).select("page_id"),
        collect_tuples(requested_df.select("page_id")),
    )
    with pytest.raises(Exception, match="ZstdError"):
        archive.read().collect()


def test_handles_empty_input(spark, tmp_path):
    archive = WarcArchive(spark, tmp_path)
    assert (
        archive.write(make_pages_df(spark, [])).isEmpty()
        and resolve_revisits(archive.read(), col("payload")).isEmpty()
    )
