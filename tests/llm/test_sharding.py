from bisect import bisect_left
from collections import Counter
from itertools import count

import pytest

from hearsay.llm.sharding import (
    assign_shards,
    compute_shard_capacities,
    build_hash_ring,
)
from tests.llm.texts import make_documents_df, make_edge_case_rows, with_extra_columns
from tests.support.tables import assert_rows_equal, collect_tuples


@pytest.mark.parametrize(
    ("rows", "shards", "slack"),
    [(2_003, 24, 0), (2_003, 5, 0.05), (3, 8, 0), (50, 1, 0)],
)
def test_assignment_matches_sequential_bounded_load_consistent_hashing(
    spark, rows, shards, slack
):
    keys_df = spark.range(rows)
    positions, node_shards = zip(*build_hash_ring(spark, shards, 4))
    capacities = compute_shard_capacities(rows, shards, slack)
    loads = Counter()
    expected = []
    for position, key in sorted(
        collect_tuples(keys_df.selectExpr("xxhash64(id)", "id"))
    ):
        clockwise_shards = (
            node_shards[node % len(node_shards)]
            for node in count(bisect_left(positions, position))
        )
        shard = next(
            shard for shard in clockwise_shards if loads[shard] < capacities[shard]
        )
        expected.append((key, shard, loads[shard]))
        loads[shard] += 1
    assert_rows_equal(
        assign_shards(keys_df, "id", shards, slack, virtual_nodes=4), expected
    )


def test_balances_hot_key_and_edge_case_rows_regardless_of_input_order(spark):
    rows = (
        make_edge_case_rows()
        + [(7, "same")] * 400
        + [(None, str(i)) for i in range(400)]
    )
    sharded_df = assign_shards(
        make_documents_df(spark, rows).selectExpr(
            "*", "'old' AS shard", "'old' AS slot"
        ),
        "doc_id",
        24,
    )

    assert_rows_equal(sharded_df.drop("shard", "slot"), with_extra_columns(rows))
    capacities = compute_shard_capacities(len(rows), 24, 0)
    assert max(capacities) - min(capacities) == 1
    assert_rows_equal(
        sharded_df.select("shard", "slot"),
        [(shard, slot) for shard in range(24) for slot in range(capacities[shard])],
    )
    assert_rows_equal(
        assign_shards(make_documents_df(spark, rows[::-1]).coalesce(1), "doc_id", 24),
        collect_tuples(sharded_df),
    )
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        name in plan
        for name in ("Python", "Arrow", "ExistingRDD", "NestedLoop", "SinglePartition")
    )


def test_adding_a_shard_reassigns_few_rows(spark):
    before_df, after_df = (
        assign_shards(spark.range(20_000), "id", num_shards, slack=0.1)
        for num_shards in (24, 25)
    )
    assert (
        before_df.join(after_df, ["id", "shard"], "left_anti").count() < 2 * 20_000 / 25
    )


def test_handles_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), "doc_id", 3).isEmpty()
