"""Tests for the store's partition layout, lookup pruning and migration from a legacy collector database."""

import hashlib
import sqlite3
from contextlib import closing

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from hearsay import runtime
from hearsay.jobs import store as store_module
from hearsay.jobs.migration import MigrationError, get_migrated_rows, migrate
from hearsay.jobs.store import STORE_SCHEMA, SeenStore
from hearsay.operators import lookups
from hearsay.sinks.tables import AppendTable
from hearsay.sources import database
from hearsay.sources.tables import FEED
from tests.support.faults import stop_before_commit
from tests.support.tables import assert_rows_equal, frame, collect_tuples
from tests.support.wire import channel_update, make_feed_row


def make_messages_df(spark, *bounds):
    return spark.range(*bounds).selectExpr(
        "id AS message_id",
        "binary(string(id)) AS payload",
        "unhex(sha2(string(id), 256)) AS digest",
    )


def iter_plan_nodes(node):
    yield node
    for i in range(node.children().size()):
        yield from iter_plan_nodes(node.children().apply(i))


def shuffled_scans(rows) -> int:
    plan = rows._jdf.queryExecution().executedPlan()
    return sum(
        node.toString().count("FileScan")
        for node in iter_plan_nodes(plan)
        if "Exchange" in node.nodeName()
    )


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Return a store with ids 0 to 299 in commits with partition prefix lengths 2, 1 and 0, then two empty commits."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(store_module, "ROWS_PER_PREFIX", 10)
        store = SeenStore(
            spark, tmp_path_factory.mktemp("store") / "it's a store"
        ).seed(make_messages_df(spark, 200))
        for start, end in ((200, 295), (295, 300), (300, 300), (300, 300)):
            store.insert(make_messages_df(spark, start, end), end - start)
    return store


@pytest.fixture
def fixed_plans(spark):
    with runtime.session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def test_lookup_prunes_partitions_by_digest_prefix(spark, store, fixed_plans):
    def get_partition_prefix(message_id):
        prefix_length = 2 if message_id < 200 else 1 if message_id < 295 else 0
        return hashlib.sha256(b"%d" % message_id).hexdigest()[:prefix_length]

    lookup_ids = [7, 250, 297, 999]
    digests = [
        hashlib.sha256(b"%d" % message_id).hexdigest() for message_id in lookup_ids
    ]
    matched_prefixes = [
        prefix
        for prefix in map(get_partition_prefix, range(300))
        if any(digest.startswith(prefix) for digest in digests)
    ]

    known_df = store.known(
        make_messages_df(spark, 1_000).where(col("message_id").isin(lookup_ids)),
        len(lookup_ids),
    )

    assert sorted(row.digest.hex() for row in known_df.collect()) == sorted(digests[:3])
    [scan] = (
        node
        for node in iter_plan_nodes(known_df._jdf.queryExecution().executedPlan())
        if "Scan" in node.nodeName()
    )
    scan_metrics = {
        name: scan.metrics().apply(name).value()
        for name in ("numPartitions", "numOutputRows")
    }
    assert (
        scan_metrics
        == {
            "numPartitions": len(set(matched_prefixes)),
            "numOutputRows": len(matched_prefixes),
        }
        and len(matched_prefixes) < 50
    )
    assert (
        "ReadSchema: struct<digest:binary>" in scan.toString()
        and shuffled_scans(known_df) == 0
    )


@pytest.mark.parametrize("claimed_rows", [3, 1_000, lookups.MAX_BROADCAST_KEYS + 1])
def test_lookup_never_shuffles_store_even_when_batch_is_too_large_to_broadcast(
    spark, store, fixed_plans, monkeypatch, claimed_rows
):
    intermediate_dfs = []
    monkeypatch.setattr(
        store_module,
        "checkpoint",
        lambda rows: intermediate_dfs.append(rows) or runtime.checkpoint(rows),
    )
    known_df = store.known(
        runtime.checkpoint(make_messages_df(spark, 48, 500, 50)), claimed_rows
    )
    assert_rows_equal(
        known_df, collect_tuples(make_messages_df(spark, 48, 300, 50).select("digest"))
    )
    assert sum(map(shuffled_scans, [known_df, *intermediate_dfs])) == 0


def test_size_is_read_from_parquet_footers(spark, store, tmp_path, capsys):
    store.footers().agg(F.max("message_id"), count("*")).explain("formatted")
    assert "PushedAggregation: [MAX(message_id), COUNT(*)]" in capsys.readouterr().out
    assert store.max_id() == 299 and SeenStore(spark, tmp_path).max_id() == 0
    assert_rows_equal(
        store.size().union(SeenStore(spark, tmp_path).size()), [(299, 300), (None, 0)]
    )
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_compaction_repartitions_small_commits_by_prefix(spark, tmp_path):
    store = SeenStore(spark, tmp_path)
    for start in (0, 100):
        store.insert(make_messages_df(spark, start, start + 100), 100)
    store.compact()
    assert [folder.name for folder in tmp_path.glob("*-delta-*/key_prefix=*")] == [
        "key_prefix=0x"
    ] * 2
    assert len(list(tmp_path.glob("*-base-*/key_prefix=0x?/*.parquet"))) == 16
    assert (
        store.max_id() == 199
        and store.known(make_messages_df(spark, 198, 202), 4).count() == 2
    )


def test_deduplicates_against_unpartitioned_commits(spark, tmp_path):
    for bounds in ((0, 5), (5, 5), (5, 10)):
        AppendTable(spark, tmp_path, STORE_SCHEMA).append(
            make_messages_df(spark, *bounds)
        )
    store = SeenStore(spark, tmp_path)

    def insert_new_messages(batch_size):
        batch_df = make_messages_df(spark, batch_size).withColumnRenamed(
            "message_id", "first_seq"
        )
        return store.admit(batch_df, batch_size, ["first_seq"]).select(
            "message_id", "payload"
        )

    assert_rows_equal(insert_new_messages(11), [(10, b"10")])
    assert_rows_equal(insert_new_messages(12), [(11, b"11")])
    store.compact()
    assert_rows_equal(insert_new_messages(13), [(12, b"12")])


def insert(path, rows) -> str:
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(
            "CREATE TABLE IF NOT EXISTS messages (id INTEGER PRIMARY KEY, raw BLOB UNIQUE NOT NULL)"
        )
        connection.executemany("INSERT INTO messages VALUES (?, ?)", rows)
    return str(path)


def test_migration_is_incremental_recovers_from_crash_and_seeds_deduplication(
    spark, tmp_path
):
    old_message = channel_update(1, 1)
    new_message = channel_update(2, 1)
    first_batch = [(-5, b""), (0, b"\xff" * 100_000)]
    second_batch = [(7, old_message), (2**40, b"\x0a\x01")]
    path, store = tmp_path / "old #1?.db", SeenStore(spark, tmp_path / "store")

    assert migrate([insert(path, first_batch)], store) == 2
    insert(path, second_batch)
    original_bytes = path.read_bytes()
    with stop_before_commit("store"):
        migrate([path], store)
    assert [migrate([path], store) for _ in range(2)] == [
        2,
        0,
    ] and path.read_bytes() == original_bytes

    source_rows = [
        (*row, run)
        for run, rows in enumerate((first_batch, second_batch), 1)
        for row in rows
    ]
    assert_rows_equal(
        get_migrated_rows(store),
        [
            (row_id, hashlib.sha256(raw).hexdigest(), len(raw), run)
            for row_id, raw, run in source_rows
        ],
    )
    inserted_df = store.add_feed(
        frame(
            spark,
            FEED.schema,
            [make_feed_row(1, 0, old_message), make_feed_row(2, 0, new_message)],
        )
    )
    assert_rows_equal(
        inserted_df.select("message_id", "payload"), [(2**40 + 1, new_message)]
    )
    with pytest.raises(MigrationError, match="of its own"):
        migrate([insert(path, [(2**40 + 1, b"late")])], store)


def test_migration_fails_on_new_row_below_high_water_mark(spark, tmp_path):
    store = SeenStore(spark, tmp_path / "store")
    paths = [insert(tmp_path / "a.db", [(5, b"a")]), insert(tmp_path / "b.db", [])]
    migrate(paths, store)
    insert(paths[1], [(3, b"b")])
    with pytest.raises(MigrationError, match="1 rows up to id 5, the database 2"):
        migrate(paths, store)


def test_database_is_read_in_bounded_ranges_despite_id_gaps(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(database, "IDS_PER_RANGE", 50)
    rows = [
        (row_id, b"%d" % row_id)
        for row_id in (-(2**63), *range(1_000), 10**12, 2**63 - 1)
    ]
    ranges_df = runtime.checkpoint(
        database.compute_id_ranges(
            spark, [insert(tmp_path / "old.db", rows)], boundary=499
        )
    )
    sizes = [size for [size] in collect_tuples(ranges_df.select("messages"))]
    assert min(sizes) >= 1 and max(sizes) <= 50 and len(sizes) < 50
    assert_rows_equal(database.read_ranges(ranges_df), rows)
