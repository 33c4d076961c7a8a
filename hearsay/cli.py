"""Run a job, a service or a plan: `python -m hearsay COMMAND --help`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hearsay.archive_format import stream_archives
from hearsay.functions.clock import Rotation
from hearsay.functions.messages import TYPE_CODES
from hearsay.functions.names import PUBLISHED_PREFIX
from hearsay.jobs import disk, exports, maintenance, migration, repository
from hearsay.jobs.collector import collect_feed
from hearsay.jobs.counters import Journal
from hearsay.jobs.store import SeenStore
from hearsay.jobs.stranded import finalize_orphaned_archives
from hearsay.jobs.uploader import Uploader, open_attempt_log
from hearsay.operators import inventory, metrics, status, uploads
from hearsay.plans.catalog import PLANS
from hearsay.runtime import build_session
from hearsay.sources import files, tables
from hearsay.sources.archives import audit_archives
from hearsay.sources.external import list_bucket, read_listing_text
from hearsay.streaming import monitors, stages
from hearsay.streaming.forwarding import BoundedForwarder, Forwarder
from hearsay.streaming.progress import await_termination, read_progress
from hearsay.streaming.topics import Topic, open_topic

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

MONITORS = {
    "stage-counters": (monitors.StageCounters, tables.FEED),
    "hourly-counts": (monitors.HourlyCounts, tables.FEED),
    "feed-sessions": (monitors.FeedSessions, tables.FEED),
    "channel-policies": (monitors.ChannelPolicies, tables.FEED),
    "service-status": (monitors.ServiceStatus, tables.STATUS_OPS),
    "counter-values": (monitors.CounterValues, tables.METRIC_OPS),
}
OPTIONS = {
    "--feed": {"required": True, "help": "Parquet file or folder of deliveries"},
    "--input": {
        "required": True,
        "help": "folder in which the Parquet files of the stream appear",
    },
    "--seen": {"required": True, "help": "Parquet table of message_id and payload"},
    "--store": {"required": True, "help": "folder of the store of seen messages"},
    "--folder": {
        "required": True,
        "help": "folder for the output and state of this job",
    },
    "--files": {
        "required": True,
        "help": "folder of archives, or a table of them named *.parquet",
    },
    "--archives": {"required": True, "help": "folder of archives"},
    "--bucket": {"required": True, "help": "bucket or folder to publish to"},
    "--objects": {
        "required": True,
        "help": "bucket or folder to list, or its listing named *.parquet",
    },
    "--repository": {
        "required": True,
        "help": "folder of the table of tracked paths; it needn't exist yet",
    },
    "--listing": {
        "help": "the repository's printed listing, as text or *.parquet; its paths count as tracked"
    },
    "--tables": {
        "required": True,
        "help": "folder that holds each table as NAME.parquet",
    },
    "--rotation": {
        "type": Rotation,
        "default": Rotation.HOURLY,
        "help": "hourly (default) or daily",
    },
    "--prefix": {
        "default": PUBLISHED_PREFIX,
        "help": "the part of the bucket to look at",
    },
    "--base-url": {
        "default": inventory.BASE_URL,
        "help": "the bucket's public address",
    },
    "--limit": {"type": int, "help": "only this many objects, newest name first"},
    "--any-folder": {
        "action": "store_true",
        "help": "match by file name, in whatever folder it is tracked",
    },
    "--dry-run": {"action": "store_true", "help": "show the plan and write nothing"},
    "--shards": {
        "type": int,
        "help": "write this many compressed shards a day instead of one plain file",
    },
    "--start": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "first time to include, UTC",
    },
    "--end": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "first time to leave out, UTC",
    },
    "--moment": {"required": True, "type": datetime.fromisoformat, "help": "UTC"},
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the time to report for, UTC; by default the present",
    },
    "--type": {"required": True, "choices": list(TYPE_CODES)},
    "--interval": {
        "help": 'keep running, with a batch every "1 minute" or so; by default catch up and end'
    },
    "--close": {
        "action": "store_true",
        "help": "close the current period's file too when the stream ends",
    },
    "--retention": {"help": 'forget messages after, say, "72 hours"; by default never'},
    "--since": {
        "type": datetime.fromisoformat,
        "help": "first name time to include, UTC; by default any",
    },
    "--before": {
        "type": datetime.fromisoformat,
        "help": "first name time to leave out, UTC; by default none",
    },
    "--database": {
        "required": True,
        "nargs": "+",
        "help": "SQLite files with a table messages(id, raw)",
    },
    "--brokers": {
        "required": True,
        "help": "Kafka's host:port,host:port, or the path of a folder of stored topics",
    },
    "--from-topic": {"required": True, "help": "the topic to follow"},
    "--to-topic": {"required": True, "help": "the topic to publish to"},
    "--to-brokers": {"help": "where that topic is, if not on the same brokers"},
    "--kafka": {
        "nargs": "*",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "options of Spark's Kafka connector",
    },
    "names": {"nargs": "+", "help": "object names, with or without the prefix"},
    "monitor": {"choices": list(MONITORS)},
    "plan": {"choices": list(PLANS), "metavar": "PLAN", "help": ", ".join(PLANS)},
}
UPLOADER_OPTIONS = ("--bucket", "--folder", "--repository", "--listing", "--base-url")
SOURCE_OPTIONS = ("--brokers", "--from-topic", "--kafka", "--folder", "--interval")
SINK_OPTIONS = ("--to-topic", "--to-brokers")
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[handler.__name__.replace("_", "-")] = (handler, options)
        return handler

    return register


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _list_files(
    spark: SparkSession, args: argparse.Namespace, subfolder: str = ""
) -> DataFrame:
    if _is_parquet_path(args.files):
        return files.from_table(tables.ARCHIVE_FILES.read(spark, args.files))
    return files.list_folder(spark, args.files, subfolder)


def _read_bucket_objects(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    reader = (
        tables.BUCKET_OBJECTS.read if _is_parquet_path(args.objects) else list_bucket
    )
    return reader(spark, args.objects)


def _read_listed_objects(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return inventory.list_objects(_read_bucket_objects(spark, args), args.prefix)


def _repository(spark: SparkSession, args: argparse.Namespace) -> repository.Repository:
    if args.listing is None:
        return repository.Repository(spark, args.repository)
    reader = (
        tables.TRACKED_LINES.read
        if _is_parquet_path(args.listing)
        else read_listing_text
    )
    return repository.Repository(spark, args.repository, reader(spark, args.listing))


def _create_uploader(spark: SparkSession, args: argparse.Namespace) -> Uploader:
    return Uploader(
        spark, args.bucket, args.folder, _repository(spark, args), args.base_url
    )


def _open_topic_from_args(
    spark: SparkSession, args: argparse.Namespace, brokers: str | None, topic_name: str
) -> Topic:
    return open_topic(
        spark,
        brokers or args.brokers,
        topic_name,
        dict(option.split("=", 1) for option in args.kafka),
    )


def _resolve_now(args: argparse.Namespace) -> datetime:
    return args.now or datetime.now(timezone.utc)


@command("--seen", "--store")
def seed_store(spark, args):
    """Initialize a store from a table of previously seen messages."""
    SeenStore(spark, args.store).seed(tables.SEEN_MESSAGES.read(spark, args.seen))


@command("--database", "--store")
def migrate(spark, args):
    """Migrate a legacy collector database into a store. Later runs copy only new rows."""
    store = SeenStore(spark, args.store)
    migration.migrate(args.database, store)
    return store.size()


@command("--store")
def store_size(spark, args):
    """Show the store's maximum id and message count, read from its Parquet footers."""
    return SeenStore(spark, args.store).size()


@command("--store")
def compact_store(spark, args):
    """Compact the store into a single commit so lookups open fewer files. Stop its services first."""
    SeenStore(spark, args.store).compact()


@command("--folder")
def compact_logs(spark, args):
    """Compact each log of a stopped service into a single commit so reports open fewer files."""
    disk.compact_logs(spark, args.folder)


@command("--folder")
def list_replaced(spark, args):
    """List the superseded commits and archives that are safe to delete from a store or job folder."""
    return disk.find_superseded_data(spark, args.folder)


@command("--files", "--objects", "--repository", "--listing", "--base-url", "--dry-run")
def release(spark, args):
    """Verify a data folder against the bucket, track uploaded files, and report whether each is safe to delete."""
    is_parquet_listing = _is_parquet_path(args.objects)
    objects_df = (
        _read_bucket_objects(spark, args)
        if is_parquet_listing
        else list_bucket(spark, args.objects, checksums=True)
    )
    return disk.release_files(
        _list_files(spark, args),
        objects_df,
        _repository(spark, args),
        args.base_url,
        args.dry_run,
    )


@command("--feed", "--store", "--folder", "--rotation")
def collect(spark, args):
    """Run the pipeline once: read a feed, deduplicate against the store, and write compressed archives."""
    return collect_feed(spark, args.feed, args.store, args.folder, args.rotation)


@command("--feed", "--folder", "--shards")
def export(spark, args):
    """Write a feed's distinct messages as daily archives."""
    feed_df = tables.FEED.read(spark, args.feed)
    if args.shards:
        return exports.export_shards(feed_df, args.folder, args.shards)
    return exports.export_daily(feed_df, args.folder)


@command("--files", *UPLOADER_OPTIONS, "--dry-run")
def upload(spark, args):
    """Compress, publish and track the finalized archives in a data folder."""
    return _create_uploader(spark, args).upload(
        _list_files(spark, args, PUBLISHED_PREFIX), dry_run=args.dry_run
    )


@command("--objects", "--repository", "--listing", "--prefix")
def sync_status(spark, args):
    """Report how much of the bucket is tracked."""
    return inventory.compute_sync_status(
        _read_listed_objects(spark, args), _repository(spark, args).paths()
    )


@command(
    "--objects", "--repository", "--listing", "--prefix", "--limit", "--any-folder"
)
def list_missing(spark, args):
    """List the objects that aren't tracked."""
    tracked_df = _repository(spark, args).paths()
    return inventory.find_missing_objects(
        _read_listed_objects(spark, args), tracked_df, args.limit, args.any_folder
    )


@command("--objects", "--prefix", "--limit")
def list_latest(spark, args):
    """List the latest objects, ordered by name."""
    return inventory.get_latest_objects(
        _read_listed_objects(spark, args), args.limit or inventory.LATEST_OBJECTS_LIMIT
    )


@command(
    "--objects",
    "--repository",
    "--listing",
    "--prefix",
    "--limit",
    "--base-url",
    "--dry-run",
)
def track_missing(spark, args):
    """Track every untracked object that meets the minimum size."""
    objects_df = _read_bucket_objects(spark, args)
    repo = _repository(spark, args)
    return repository.track_missing(
        objects_df, repo, args.prefix, args.limit, args.base_url, args.dry_run
    )


@command(
    "names",
    "--objects",
    "--repository",
    "--listing",
    "--prefix",
    "--base-url",
    "--dry-run",
)
def track(spark, args):
    """Track objects by name."""
    requests_df = spark.createDataFrame(
        list(enumerate(args.names, 1)), tables.ADD_REQUESTS.schema
    )
    objects_df = _read_bucket_objects(spark, args)
    repo = _repository(spark, args)
    return repository.track_requested(
        requests_df, objects_df, repo, args.prefix, args.base_url, args.dry_run
    )


@command("--files")
def audit(spark, args):
    """Check the integrity of every archive."""
    return audit_archives(_list_files(spark, args))


@command("--files", "--folder")
def recompress(spark, args):
    """Write compressed copies of the uncompressed archives."""
    return maintenance.recompress(_list_files(spark, args), args.folder)


@command("--files", "--folder")
def repair(spark, args):
    """Recover corrupt archives into repaired/, and copy unrecoverable ones to quarantine/."""
    return maintenance.repair(
        _list_files(spark, args), f"{args.folder}/repaired", f"{args.folder}/quarantine"
    )


@command("--folder", "--objects")
def finish_open(spark, args):
    """Finalize the orphaned archives left in a data folder's temp/ after a shutdown so they can be uploaded."""
    return finalize_orphaned_archives(
        files.list_folder(spark, args.folder),
        _read_bucket_objects(spark, args),
        args.folder,
    )


@command("--store", "--files", "--objects", "--repository", "--listing")
def trace(spark, args):
    """Show the pipeline stage each stored message has reached. Confirming publication requires a scan-bucket listing."""
    stored_df = SeenStore(spark, args.store).read()
    tracked_df = _repository(spark, args).paths()
    return uploads.trace_messages(
        stored_df,
        _list_files(spark, args),
        _read_bucket_objects(spark, args),
        tracked_df,
    )


@command("--files", "--folder")
def compact(spark, args):
    """Compact each day's archives into one file in daily/, and list corrupt or undated sources in report/."""
    return maintenance.compact_daily(
        _list_files(spark, args), f"{args.folder}/daily", f"{args.folder}/report"
    )


@command("--files", "--folder")
def load(spark, args):
    """Load the records of valid archives into a table."""
    return maintenance.load_strict(_list_files(spark, args), args.folder)


@command("--files", "--store", "--folder")
def rebuild_store(spark, args):
    """Rebuild a store from archives, and list corrupt archives in a table in the output folder."""
    maintenance.rebuild_store(_list_files(spark, args), args.store, args.folder)


@command("--files", "--store", "--folder")
def recover(spark, args):
    """Archive the stored messages that are missing from all archives."""
    return maintenance.recover_unarchived(
        SeenStore(spark, args.store).read(), _list_files(spark, args), args.folder
    )


@command("--files", "--start", "--end", "--type", "--folder")
def extract(spark, args):
    """Extract messages of one type within a time range into a table."""
    if _is_parquet_path(args.files):
        return exports.extract_range_from_files(
            _list_files(spark, args), args.start, args.end, args.type, args.folder
        )
    return exports.extract_range(
        spark, args.files, args.start, args.end, args.type, args.folder
    )


@command("--archives", "--folder", "--since", "--before")
def export_replay(spark, args):
    """Export the network's latest messages as archives that a new node can replay to bootstrap."""
    return exports.export_replay(
        spark, args.archives, args.folder, args.since, args.before
    )


@command("--files", "--moment")
def snapshot(spark, args):
    """Build a point-in-time snapshot of the channel network."""
    return exports.snapshot_network(_list_files(spark, args), args.moment)


@command("--bucket", "--folder", "--prefix")
def scan_bucket(spark, args):
    """Write a live bucket's listing, with checksums, as a table."""
    return maintenance.scan_bucket(spark, args.bucket, args.folder, args.prefix)


@command("--folder")
def health(spark, args):
    """Show each stage's status and throughput, from the monitoring logs in a service's folder."""
    return Journal(spark, args.folder).health()


@command("--folder")
def progress(spark, args):
    """Show a service's latest rates, lag and state size."""
    return metrics.fold_metrics(read_progress(spark, args.folder))


@command("--folder")
def dashboard(spark, args):
    """Show a service's dashboard metrics."""
    return metrics.build_dashboard(Journal(spark, args.folder).counters.as_operations())


@command("--folder", "--now")
def freshness(spark, args):
    """Show the time since each stage of a service last processed a message."""
    return metrics.compute_stage_freshness(
        Journal(spark, args.folder).counters.as_operations(), _resolve_now(args)
    )


@command("--folder", "--now", "--rotation")
def open_archive(spark, args):
    """Show the archive that a service is writing and the time until it is flushed."""
    return metrics.get_open_archives(
        Journal(spark, args.folder).counters.as_operations(),
        _resolve_now(args),
        args.rotation,
    )


@command("--folder")
def stage_status(spark, args):
    """Show the status, last error and message count of a service's stages."""
    return status.get_service_status(
        Journal(spark, args.folder).statuses.as_operations()
    )


@command("--folder")
def upload_runs(spark, args):
    """Show the outcome of each uploader run."""
    return uploads.summarise_runs(open_attempt_log(spark, args.folder).read())


@command("plan", "--tables")
def run(spark, args):
    """Run a predefined plan from the catalog."""
    return PLANS[args.plan](spark, args.tables)


def _run_service(service, stream_df: DataFrame, args: argparse.Namespace) -> None:
    await_termination(service.start(stream_df, args.interval))
    if getattr(args, "close", False):
        service.close()
    elif isinstance(service, stages.FeedService):
        service.shut_down()


@command("--feed", "--store", *UPLOADER_OPTIONS, "--rotation", "--interval", "--close")
def serve(spark, args):
    """Run the end-to-end collector, from a live feed to the bucket."""
    service = stages.CollectorService(
        SeenStore(spark, args.store),
        args.folder,
        _create_uploader(spark, args),
        args.rotation,
    )
    _run_service(service, tables.FEED.stream(spark, args.feed), args)


@command("--feed", "--folder", "--interval")
def serve_bridge(spark, args):
    """Run only the bridge, writing to the raw/ feed."""
    _run_service(
        stages.Bridge(spark, args.folder), tables.FEED.stream(spark, args.feed), args
    )


@command("--feed", "--store", "--folder", "--interval")
def serve_dedup(spark, args):
    """Run only the deduplicator, writing to the unique/ feed."""
    _run_service(
        stages.Deduplicator(SeenStore(spark, args.store), args.folder),
        tables.FEED.stream(spark, args.feed),
        args,
    )


@command("--feed", "--folder", "--retention", "--interval")
def serve_forwarder(spark, args):
    """Deduplicate without a store, writing to the unique/ feed."""
    service = (
        BoundedForwarder(spark, args.folder, args.retention)
        if args.retention
        else Forwarder(spark, args.folder)
    )
    _run_service(service, tables.FEED.stream(spark, args.feed), args)


@command("--feed", "--folder", "--rotation", "--interval", "--close")
def serve_archiver(spark, args):
    """Run only the archiver, writing to daily/."""
    _run_service(
        stages.ArchiveService(spark, args.folder, args.rotation),
        tables.FEED.stream(spark, args.feed),
        args,
    )


@command(*SOURCE_OPTIONS, *SINK_OPTIONS)
def serve_topic_bridge(spark, args):
    """Run only the bridge, from the upstream topic to a raw topic."""
    bridge = stages.KafkaBridge(
        spark,
        args.folder,
        _open_topic_from_args(spark, args, args.to_brokers, args.to_topic),
    )
    _run_service(
        bridge,
        _open_topic_from_args(spark, args, args.brokers, args.from_topic).records(),
        args,
    )


@command(*SOURCE_OPTIONS, *SINK_OPTIONS, "--store")
def serve_topic_dedup(spark, args):
    """Run only the deduplicator, from a raw topic to a topic of unique messages."""
    sink_topic = _open_topic_from_args(spark, args, args.to_brokers, args.to_topic)
    deduplicator = stages.Deduplicator(
        SeenStore(spark, args.store), args.folder, sink_topic
    )
    _run_service(
        deduplicator,
        _open_topic_from_args(spark, args, args.brokers, args.from_topic).read_stream(),
        args,
    )


@command(*SOURCE_OPTIONS, "--rotation", "--close")
def serve_topic_archiver(spark, args):
    """Run only the archiver, from a topic of unique messages to daily/."""
    source_topic = _open_topic_from_args(spark, args, args.brokers, args.from_topic)
    _run_service(
        stages.ArchiveService(spark, args.folder, args.rotation),
        source_topic.read_once(),
        args,
    )


@command("--files", *UPLOADER_OPTIONS, "--interval")
def serve_uploader(spark, args):
    """Publish the files in a data folder as they are finalized, and republish them when they change."""
    archives_df = stream_archives(
        spark, args.files, subfolder=PUBLISHED_PREFIX, everyTrigger=True
    )
    _run_service(
        stages.UploadService(_create_uploader(spark, args), args.folder),
        archives_df,
        args,
    )


@command("--files", "--store", "--folder", "--interval")
def serve_importer(spark, args):
    """Import messages into the store as new archive files arrive."""
    _run_service(
        stages.ImportService(SeenStore(spark, args.store), args.folder),
        stream_archives(spark, args.files),
        args,
    )


@command("monitor", "--input", "--folder", "--interval")
def serve_monitor(spark, args):
    """Maintain a continuously updated monitoring table from a feed or an operation log."""
    monitor_cls, source_table = MONITORS[args.monitor]
    _run_service(
        monitor_cls(spark, args.folder), source_table.stream(spark, args.input), args
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hearsay", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(function=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        if not name.startswith("serve"):
            subparser.add_argument(
                "--output", help="write the whole result to this new Parquet folder"
            )
            subparser.add_argument(
                "--show", type=int, default=50, help="else print this many rows of it"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hearsay").setLevel(logging.INFO)
    result_df = args.function(SparkSession.getActiveSession() or build_session(), args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=80)
