"""Query plans for the collector's metrics and service status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearsay.operators import metrics, status
from hearsay.sources.tables import METRIC_OPS, STATUS_OPS


def fold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the current value of each counter from the operation log."""
    return metrics.fold_metrics(METRIC_OPS.load(spark, tables_dir))


def handler_metrics(
    spark: SparkSession, tables_dir: str, stage: str = "dedup"
) -> DataFrame:
    """Sum a stage's counters across all processes, so the totals survive restarts."""
    return metrics.compute_stage_totals(METRIC_OPS.load(spark, tables_dir), stage)


def dashboard_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the dashboard statistics for each process."""
    return metrics.build_dashboard(METRIC_OPS.load(spark, tables_dir))


def stage_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the time since the last handled message for each process and stage."""
    return metrics.compute_stage_freshness(METRIC_OPS.load(spark, tables_dir))


def open_archive_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the message count, size and time until flush for each process's open archive."""
    return metrics.get_open_archives(METRIC_OPS.load(spark, tables_dir))


def metric_hourly_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate the operation log into an hourly time series per counter, for charts and rates."""
    return metrics.build_hourly_history(METRIC_OPS.load(spark, tables_dir))


def service_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the status, error and message count for each process and service."""
    return status.get_service_status(STATUS_OPS.load(spark, tables_dir))


def service_error_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the intervals that services spent in an error state, and how each one ended."""
    return status.find_error_episodes(STATUS_OPS.load(spark, tables_dir))
