"""The repository's table of tracked paths, and the jobs that register objects in it by URL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearsay.functions.columns import sql
from hearsay.functions.names import PUBLISHED_PREFIX
from hearsay.operators.inventory import (
    BASE_URL,
    list_objects,
    parse_listing,
    plan_missing,
    plan_requested,
)
from hearsay.runtime import checkpoint
from hearsay.sinks.tables import AppendTable

# Every upload reads the whole table, so it is compacted whenever it has more commits than this.
MAX_COMMITS = 64


class Repository(AppendTable):
    """A table with one row per tracked path and, where known, the URL of its content.

    Paths in the optional text `listing` also count as tracked. Any that are missing from the table are
    written by the next `track` call, so a dry run has no side effects.
    """

    def __init__(
        self, spark: SparkSession, path: str, listing: DataFrame | None = None
    ):
        super().__init__(spark, path, "tracked_path string, url string")
        self._unwritten = listing and parse_listing(listing).select("tracked_path")

    def paths(self) -> DataFrame:
        committed_paths = self.read().select("tracked_path")
        if self._unwritten is None:
            return committed_paths
        return (
            committed_paths.union(self._unwritten).distinct()
            if self.log.newest()
            else self._unwritten
        )

    def track(self, targets: DataFrame, label: str | None = None) -> None:
        """Insert the (`tracked_path`, `url`) rows whose path is not yet tracked, in a single commit."""
        if self.log.find(label):
            return
        if len(self.log.live()) > MAX_COMMITS:
            self.compact()
        if self._unwritten is not None:
            targets = targets.unionByName(self._unwritten, allowMissingColumns=True)
        deduplicated = targets.groupBy("tracked_path").agg(*sql(url="min(url)"))
        self.append(
            (
                deduplicated.join(self.read(), "tracked_path", "left_anti")
                if self.log.newest()
                else deduplicated
            ),
            label,
        )
        self._unwritten = None

    def carry_out(self, plan: DataFrame) -> DataFrame:
        """Track a plan's target paths and return a snapshot of the plan taken before the write."""
        plan = checkpoint(plan)
        self.track(
            plan.where("NOT already_tracked").selectExpr(
                "target_path AS tracked_path", "url"
            )
        )
        return plan


def track_missing(
    bucket_objects: DataFrame,
    repository: Repository,
    prefix: str = PUBLISHED_PREFIX,
    limit: int | None = None,
    base_url: str = BASE_URL,
    dry_run: bool = False,
) -> DataFrame:
    """Track untracked objects that meet the size threshold under year folders, and return the plan."""
    plan = plan_missing(
        list_objects(bucket_objects, prefix), repository.paths(), limit, base_url
    )
    return plan if dry_run else repository.carry_out(plan)


def track_requested(
    requests: DataFrame,
    bucket_objects: DataFrame,
    repository: Repository,
    prefix: str = PUBLISHED_PREFIX,
    base_url: str = BASE_URL,
    dry_run: bool = False,
) -> DataFrame:
    """Track the objects requested by name. Names that don't exist are reported with `found` set to false."""
    plan = plan_requested(
        requests,
        list_objects(bucket_objects, prefix),
        repository.paths(),
        prefix,
        base_url,
    )
    return plan if dry_run else repository.carry_out(plan)
