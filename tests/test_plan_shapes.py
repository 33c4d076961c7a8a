"""Tests for physical plan properties that affect performance at scale."""

import pytest

from hearsay.plans.catalog import PLANS


@pytest.fixture
def explain(spark, data_root, capsys):
    def get_physical_plan(name: str) -> str:
        PLANS[name](spark, str(data_root / "sf0.001")).explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "name",
    [
        "dedup_first_seen",
        "stage_counters",
        "hourly_feed_traffic",
        "peer_contribution",
        "unannounced_channels",
    ],
)
def test_feed_is_scanned_unwrapped_and_hashed_once_in_jvm(explain, name):
    plan = explain(name)
    assert (
        sum("FileScan" in line and "body#" in line for line in plan.splitlines()) == 1
    )
    assert plan.count("AS _stated") == 1
    assert plan.count("sha2(") <= plan.count("FileScan")
    assert "Python" not in plan and "Arrow" not in plan


def test_deduplication_uses_partial_aggregation_and_single_shuffle(explain):
    plan = explain("dedup_first_seen")
    assert plan.count("Exchange") == 1 and "partial_min" in plan
    assert "Sort" not in plan and "headers#" not in plan


def test_daily_ranking_applies_window_group_limit_before_shuffle(explain):
    assert "row_number(), 10, Partial" in explain("noisy_channels")


def test_files_are_filtered_by_name_before_reading(explain):
    _, upstream_plan = explain("network_snapshot").split("MapInArrow")
    assert any(
        "Filter" in line and "regexp_replace" in line
        for line in upstream_plan.splitlines()
    )


def test_bucket_prefix_filter_is_pushed_down_to_scan(explain):
    assert "StringStartsWith(object_name,daily/)" in explain("browse_objects")
