"""Bridge, deduplicator and archiver as independent services that communicate only through topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hearsay.functions.binary import sha256_hex
from hearsay.functions.clock import Rotation, hour_start
from hearsay.functions.columns import alias_columns, sql
from hearsay.functions.names import PUBLISHED_PREFIX
from hearsay.jobs.store import SeenStore
from hearsay.operators.metrics import STAGES
from hearsay.sources.archives import read_records
from hearsay.sources.external import feed_from_records
from hearsay.sources.files import list_folder
from hearsay.streaming.progress import await_termination
from hearsay.streaming.stages import ArchiveService, Deduplicator, KafkaBridge
from hearsay.streaming.topics import Topic


class StagePipeline:
    """Runs `upstream` -> bridge -> `raw` -> deduplicator -> `unique` -> archiver in one application.

    Each stage keeps its checkpoint and monitoring logs in a subfolder named after it, so it can stop independently.
    """

    def __init__(
        self,
        upstream: Topic,
        raw: Topic,
        unique: Topic,
        store: SeenStore,
        folder: str,
        rotation: Rotation = Rotation.HOURLY,
    ):
        self._data_folder = f"{folder}/archiver"
        self.bridge = KafkaBridge(store.spark, f"{folder}/bridge", raw)
        self.deduplicator = Deduplicator(store, f"{folder}/dedup", unique)
        self.archiver = ArchiveService(store.spark, self._data_folder, rotation)
        self._wiring = {
            "bridge": (self.bridge, upstream.records),
            "dedup": (self.deduplicator, raw.read_stream),
            "archiver": (self.archiver, unique.read_once),
        }

    def start(self, stage: str, interval: str | None = None) -> StreamingQuery:
        service, subscribe = self._wiring[stage]
        return service.start(subscribe(), interval)

    def catch_up(self, *stages: str) -> None:
        """Run the given stages (default: all) sequentially until each has processed its topic's backlog."""
        for stage in stages or STAGES:
            await_termination(self.start(stage))

    def close(self) -> None:
        """Close the open archive and mark all stages as stopped. Call after their streams have stopped permanently."""
        self.bridge.shut_down()
        self.deduplicator.shut_down()
        self.archiver.close()

    def totals(self) -> DataFrame:
        """Return the counter totals of all three stages."""
        bridge_df, dedup_df, archiver_df = (
            service.counters.totals() for service, _ in self._wiring.values()
        )
        return bridge_df.union(dedup_df).union(archiver_df)

    def whereabouts(self, unique_records: DataFrame) -> DataFrame:
        """Return each record of the unique topic with the hour of its archive, or null if it is not yet archived."""
        files = list_folder(
            unique_records.sparkSession, self._data_folder, PUBLISHED_PREFIX
        )
        archive_cols = alias_columns(
            payload_sha256=sha256_hex("record"), hour_start=hour_start("name_time")
        )
        published_df = feed_from_records(unique_records).select(
            *alias_columns(payload_sha256=sha256_hex("body")),
            *sql(first_seq="seq"),
            "arrival_ts",
            "sent_ts",
            "headers",
        )
        return published_df.join(
            read_records(files, strict=True).select(*archive_cols),
            "payload_sha256",
            "left",
        )
