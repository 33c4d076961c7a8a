"""End-to-end tests that verify every plan against an independent reference."""

import pytest

from hearsay.plans.catalog import PLANS
from tests.support.awkward import write_edge_case_tables
from tests.support.faults import losing_executors
from tests.support.verify import verify_result


@pytest.fixture(scope="module")
def awkward_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(folder)
    return folder


@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_reference_on_edge_case_tables(spark, awkward_tables, name):
    verify_result(name, PLANS[name](spark, awkward_tables), awkward_tables)


@pytest.mark.parametrize(
    "name", ["feed_to_archive", "forecast_hourly_volume", "cluster_channel_behaviour"]
)
def test_plan_matches_reference_on_generated_tables(spark, data_root, name):
    """Cover the main job and the models whose accuracy can only be measured on a larger dataset."""
    verify_result(
        name, PLANS[name](spark, str(data_root / "sf0.01")), data_root / "sf0.01"
    )


@pytest.mark.parametrize("name", ["feed_to_archive", "upload_pending_archives"])
def test_file_writing_jobs_tolerate_executor_loss(spark, awkward_tables, name):
    with losing_executors(spark):
        result_df = PLANS[name](spark, awkward_tables)
    verify_result(name, result_df, awkward_tables)
