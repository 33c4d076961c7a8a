"""Tests for pipeline stages connected by topics. The Kafka source and sink are mocked, so no broker is needed."""

import random
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from hearsay import cli
from hearsay.jobs.counters import StatusLog
from hearsay.jobs.store import SeenStore
from hearsay.sources.external import (
    KAFKA_RECORD_SCHEMA,
    feed_from_records,
    records_from_feed,
)
from hearsay.sources.tables import FEED, SEEN_MESSAGES
from hearsay.streaming import replay
from hearsay.streaming.linked import StagePipeline
from hearsay.streaming.stages import ArchiveService, KafkaBridge
from hearsay.streaming.topics import KafkaTopic, FileTopic, open_topic
from tests.support.faults import stop_before_commit
from tests.support.folders import read_records_by_file
from tests.support.tables import assert_rows_equal, frame, collect_tuples
from tests.support.wire import ts_at, channel_update, make_feed_row, wrap_in_envelope

A, B, C = (channel_update(channel, 1) for channel in range(3))
# Placeholder broker addresses for the tests.
BROKERS = "one.invalid:9092,two.invalid:9092"


def make_headers(*pairs) -> list[dict]:
    return [{"header_name": name, "header_value": value} for name, value in pairs]


def test_file_topic_preserves_order_timestamps_and_headers(spark, tmp_path):
    edge_case_headers = [("peer", "é"), (None, "nameless"), ("peer", None), ("", "")]
    topic = FileTopic(spark, tmp_path, "raw")
    for label, rows in (
        (
            "a",
            [
                (2**62, ts_at(0.000001), None, edge_case_headers, b""),
                (-1, ts_at(-2e9), ts_at(3), None, None),
            ],
        ),
        ("b", []),
    ):
        topic.append(frame(spark, FEED.schema, rows), label)
    for _ in range(2):
        topic.append(frame(spark, FEED.schema, [(5, ts_at(0), ts_at(0), [], A)]), "c")

    assert topic.stored().dtypes == frame(spark, KAFKA_RECORD_SCHEMA, []).dtypes
    assert_rows_equal(
        topic.stored().select("offset", "value"), [(0, None), (1, b""), (2, A)]
    )
    expected_first_row = (
        2**62,
        ts_at(0.000001),
        None,
        make_headers(edge_case_headers[0], *edge_case_headers[2:]),
        b"",
    )
    assert_rows_equal(
        feed_from_records(topic.stored()),
        [
            expected_first_row,
            (-1, ts_at(-2e9), ts_at(3), [], None),
            (5, ts_at(0), ts_at(0), [], A),
        ],
    )


def test_external_records_fall_back_to_broker_timestamp_and_offset(spark):
    keys = [None, b"\xff\x00", b'{"seq": 3}', b"7"]
    records_df = frame(
        spark,
        KAFKA_RECORD_SCHEMA,
        [
            (key, A, "up", 0, offset, ts_at(9), 0, None)
            for offset, key in enumerate(keys)
        ],
    )
    assert_rows_equal(
        feed_from_records(records_df),
        [(offset, ts_at(9), None, [], A) for offset in range(4)],
    )


def test_kafka_topic_passes_expected_options_and_records(spark):
    topic = open_topic(
        spark,
        BROKERS,
        "raw",
        {"kafka.security.protocol": "SSL", "startingOffsets": "latest"},
    )
    feed_df = frame(spark, FEED.schema, [make_feed_row(1, 0, A)])
    with (
        mock.patch.object(DataStreamReader, "load") as mock_load,
        mock.patch.object(DataFrameWriter, "save", autospec=True) as mock_save,
    ):
        topic.records()
        topic.append(feed_df)

    common_options = {"format": "kafka", "kafka.bootstrap.servers": BROKERS}
    common_options |= {"kafka.security.protocol": "SSL", "startingOffsets": "latest"}
    assert mock_load.call_args.kwargs == common_options | {
        "subscribe": "raw",
        "includeHeaders": "true",
    }
    assert mock_save.call_args.kwargs == common_options | {
        "topic": "raw",
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }
    written_df = mock_save.call_args.args[0]._df
    assert (
        written_df.dtypes
        == frame(spark, KAFKA_RECORD_SCHEMA, [])
        .select("key", "value", "headers")
        .dtypes
    )
    assert_rows_equal(written_df, collect_tuples(records_from_feed(feed_df)))


def test_duplicate_kafka_records_are_archived_once(spark, tmp_path):
    file_topic = FileTopic(spark, tmp_path, "unique")
    archiver = ArchiveService(spark, tmp_path / "data")

    def send_and_archive(*rows):
        file_topic.append(frame(spark, FEED.schema, rows))
        with mock.patch.object(KafkaTopic, "records", lambda _: file_topic.records()):
            archiver.start(
                KafkaTopic(spark, BROKERS, "unique").read_once()
            ).awaitTermination()

    with stop_before_commit("counters"):
        send_and_archive(make_feed_row(1, 10**7, A))
    send_and_archive(make_feed_row(1, 10**7, A), make_feed_row(2, 0, B))
    archiver.close()
    assert list(read_records_by_file(tmp_path / "data/daily").values()) == [[B], [A]]


@pytest.fixture
def topics(spark, tmp_path) -> list[FileTopic]:
    return [
        FileTopic(spark, tmp_path / "topics", name)
        for name in ("upstream", "raw", "unique")
    ]


def test_pipeline_stages_fail_independently_without_data_loss_or_duplicates(
    spark, tmp_path, topics
):
    upstream_topic, _, unique_topic = topics
    store = SeenStore(spark, tmp_path / "store").seed(
        frame(spark, SEEN_MESSAGES.schema, [(4, C)])
    )
    pipeline = StagePipeline(*topics, store, tmp_path)

    upstream_topic.append(
        frame(
            spark,
            FEED.schema,
            [
                make_feed_row(1, 4_000, wrap_in_envelope(A), "x"),
                make_feed_row(3, 0, b"?"),
            ]
            * 2,
        )
    )
    with stop_before_commit("counters"):
        pipeline.catch_up("bridge")
    with stop_before_commit("unique"):
        pipeline.catch_up("dedup")
    upstream_topic.append(
        frame(
            spark,
            FEED.schema,
            [
                make_feed_row(7, 5, A),
                make_feed_row(8, 6, B, "y"),
                make_feed_row(9, 7, C),
            ],
        )
    )
    pipeline = StagePipeline(*topics, store, tmp_path)
    pipeline.catch_up()
    pipeline.close()

    expected = [
        (1, ts_at(4_000), ts_at(3_999), make_headers(("peer", "x")), ts_at(3_600))
    ]
    expected += [(8, ts_at(6), ts_at(5), make_headers(("peer", "y")), ts_at(0))]
    assert_rows_equal(
        pipeline.whereabouts(unique_topic.stored()).drop("payload_sha256"), expected
    )
    totals = dict(collect_tuples(pipeline.totals()))
    assert [
        totals[key] for key in ("bridge.incoming", "dedup.incoming", "dedup.unique")
    ] == [7, 5, 2]
    assert totals["archiver.bytes_written"] == len(A + B)


def test_records_with_seq_are_published_and_forwarded_in_order_without_checkpointing(
    spark, tmp_path, topics
):
    upstream_topic, raw_topic, _ = topics
    rng = random.Random(4)
    seqs = [rng.choice([7, rng.randrange(-(10**12), 10**12)]) for _ in range(900)]
    feed_df = frame(
        spark, FEED.schema, [make_feed_row(seq, 0, A) for seq in seqs]
    ).repartition(5)
    with mock.patch.object(
        type(feed_df), "checkpoint", autospec=True, side_effect=type(feed_df).checkpoint
    ) as mock_checkpoint:
        upstream_topic.append(feed_df)
        KafkaBridge(spark, tmp_path / "bridge", raw_topic).start(
            upstream_topic.records()
        ).awaitTermination()

    for topic in (upstream_topic, raw_topic):
        assert_rows_equal(
            topic.stored().select("offset"), [(offset,) for offset in range(len(seqs))]
        )
        assert [
            row.seq
            for row in feed_from_records(topic.stored().orderBy("offset")).collect()
        ] == sorted(seqs)
    assert not mock_checkpoint.called


def test_large_batch_gets_consecutive_offsets_across_range_partitions(spark, topics):
    seq_expr = "CASE WHEN id < 9 THEN NULL WHEN id % 2 = 0 THEN 7 ELSE xxhash64(id) END"
    feed_df = frame(spark, FEED.schema, [make_feed_row(0, 0, A)]).crossJoin(
        spark.range(90_000)
    )
    feed_df = feed_df.drop("seq").selectExpr(f"{seq_expr} AS seq", "*")
    topics[0].append(feed_df)

    stored_df = topics[0].stored().orderBy("offset")
    assert stored_df.select("offset").toArrow()[0].to_pylist() == list(range(90_000))
    # Records with a null `seq` sort first and are read back with their offset as `seq`.
    expected = [
        *range(9),
        *sorted(feed_df.select("seq").dropna().toArrow()[0].to_pylist()),
    ]
    assert (
        feed_from_records(stored_df).select("seq").toArrow()[0].to_pylist() == expected
    )


def test_bridge_assigns_seq_to_external_records_and_preserves_existing_seq(
    spark, tmp_path, topics
):
    keys = [None, b'{"delivery_seq": 50}', b"\xff"]
    records_df = frame(
        spark,
        KAFKA_RECORD_SCHEMA,
        [
            (key, A, "up", 0, offset, ts_at(9), 0, None)
            for offset, key in enumerate(keys)
        ],
    )
    bridge = KafkaBridge(spark, tmp_path / "bridge", topics[1])
    for label in "ab":
        bridge.process(records_df, label)
    assert_rows_equal(
        feed_from_records(topics[1].stored()).select("seq"),
        [(1,), (3,), (4,), (6,), (50,), (50,)],
    )


def test_split_into_batches_matches_batch_index_and_pushes_down_filters(
    spark, tmp_path, capsys
):
    spark.range(1_000).selectExpr("greatest(id, 600) AS seq").write.parquet(
        str(tmp_path / "feed")
    )
    feed_df = spark.read.parquet(str(tmp_path / "feed"))
    batches = replay.split_into_batches(feed_df, "seq", 4)
    batch_index_col = replay.assign_batch_index(feed_df, "seq", 4)
    for batch_index, batch_df in enumerate(batches):
        assert_rows_equal(
            batch_df, collect_tuples(feed_df.where(batch_index_col == batch_index))
        )
    batches[0].explain("formatted")
    assert "LessThanOrEqual(seq,600)" in capsys.readouterr().out


def test_status_log_writes_large_batch_with_multiple_tasks(spark, tmp_path):
    log = StatusLog(spark, tmp_path / "statuses")
    log.add("running", {"bridge": 600_000})
    assert_rows_equal(
        log.read().selectExpr("count(*)", "count(DISTINCT op_seq)", "max(op_seq)"),
        [(600_001,) * 3],
    )
    assert len(log.read().inputFiles()) > 1


def test_each_stage_runs_from_cli(spark, tmp_path, topics):
    topics[0].append(
        frame(
            spark,
            FEED.schema,
            [make_feed_row(1, 0, wrap_in_envelope(A)), make_feed_row(2, 0, A)],
        )
    )
    for stage, options in (
        ("bridge", "--from-topic upstream --to-topic raw"),
        ("dedup", f"--from-topic raw --to-topic unique --store {tmp_path}/store"),
        ("archiver", "--from-topic unique --close"),
    ):
        cli.main(
            f"serve-topic-{stage} --brokers {tmp_path}/topics --folder {tmp_path}/{stage} {options}".split()
        )
    assert read_records_by_file(tmp_path / "archiver/daily") == {
        "frames-202501060000.gsp": [A]
    }
