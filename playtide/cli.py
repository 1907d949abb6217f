"""Command-line interface. See `python -m playtide --help`; the same arguments work with `spark-submit`."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from playtide import schemas, settings
from playtide.folders import Folder
from playtide.functions.clock import parse_instant
from playtide.jobs import maintenance
from playtide.jobs.backfill import Backfill, ExactlyOnceBackfill
from playtide.jobs.catalog_load import create_catalog, load_titles
from playtide.jobs.export import export_in_order
from playtide.jobs.extract import extract_snapshot
from playtide.jobs.leaderboard import rebuild_leaderboard
from playtide.jobs.purge import purge_users
from playtide.operators.changes import encode_inserts
from playtide.operators.ranking import get_latest_events
from playtide.plans import all_plans
from playtide.runtime import create_session, transient_stages
from playtide.sinks.database import DatabaseTable
from playtide.sinks.http import IdempotentSender
from playtide.sinks.key_value import KeyValueStore, RedisStore, publish
from playtide.sinks.receivers import HttpReceiver, Receiver
from playtide.sources.database import Database
from playtide.sources.dataset import as_events
from playtide.sources.topics import (
    EARLIEST,
    LATEST,
    STARTING_POSITIONS,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from playtide.storage.analytics import EventSink
from playtide.storage.destinations import Destinations
from playtide.storage.warehouse import Warehouse
from playtide.streaming.buckets import ExpiringBuckets, LateEventSplit, MinuteCounts
from playtide.streaming.dedup import ExpiringDedup
from playtide.streaming.fanout import FanOut
from playtide.streaming.ingest import ClaimingIngest, Ingest
from playtide.streaming.mirror import CorrectedTotals, SourceMirror
from playtide.streaming.monitor import ServingMonitor
from playtide.streaming.runner import StreamJob
from playtide.streaming.totals import ContentState, DailyRollup
from playtide.streaming.windows import SlidingTopContent, WindowAudience

# Derived tables that `maintain` can update incrementally from the CDC topic.
STREAMED_TABLES = {
    "accepted-copies": lambda folder, catalog: ExpiringDedup(folder),
    "content-state": ContentState,
    "corrected-totals": lambda folder, catalog: CorrectedTotals(folder),
    "daily-rollup": DailyRollup,
    "expiring-buckets": lambda folder, catalog: ExpiringBuckets(folder),
    "late-events": lambda folder, catalog: LateEventSplit(folder),
    "minute-counts": lambda folder, catalog: MinuteCounts(folder),
    "source-mirror": lambda folder, catalog: SourceMirror(folder),
    "top-content": lambda folder, catalog: SlidingTopContent(folder),
    "window-audience": lambda folder, catalog: WindowAudience(folder),
}

OPTIONS = {
    "--warehouse": dict(required=True, help="folder of the stored tables"),
    "--topic": dict(
        required=True, help="kafka://SERVERS/NAME, or a folder of Parquet messages"
    ),
    "--topic-options": dict(
        help="JSON file with reader options, such as maxOffsetsPerTrigger"
    ),
    "--progress": dict(
        required=True, help="folder in which this stream saves its position"
    ),
    "--starting": dict(
        choices=STARTING_POSITIONS, help="where to begin without saved progress"
    ),
    "--once": dict(
        action="store_true", help="stop when the topic's present messages are consumed"
    ),
    "--exactly-once": dict(
        action="store_true", help="never store an id a second time, however much later"
    ),
    "--retry": dict(
        action="store_true",
        help="post unacknowledged events again once the receiver answers",
    ),
    "--users": dict(
        required=True, help="Parquet table with the user_id of everyone to remove"
    ),
    "--source": dict(
        help="JDBC URL of the source database; --events and --catalog are then its tables"
    ),
    "--source-options": dict(
        help="JSON file with JDBC options for the source, such as user and password"
    ),
    "--events": dict(
        required=True, help="the source events, as Parquet or as a table of --source"
    ),
    "--catalog": dict(
        help="the content catalog, as Parquet or as a table of --source (default: the warehouse's)"
    ),
    "--analytics": dict(
        help="JDBC URL of an analytics database (default: the warehouse's table)"
    ),
    "--analytics-table": dict(
        default="enriched_events", help="table in the analytics database"
    ),
    "--analytics-options": dict(
        help="JSON file with JDBC options for the analytics database"
    ),
    "--store": dict(
        help="redis:// URL of the serving store (default: a stand-in in the warehouse)"
    ),
    "--receiver": dict(
        help="http(s):// URL of the receiver (default: a stand-in in the warehouse)"
    ),
    "--start": dict(
        required=True,
        help="beginning of the range as ISO text, UTC unless it names a zone",
    ),
    "--end": dict(required=True, help="end of the range, excluded"),
    "--as-of": dict(
        type=parse_instant, help="the time of the run as ISO text (default: now)"
    ),
    "--minutes": dict(
        type=int,
        default=settings.LEADERBOARD_WINDOW_MINUTES,
        help="length of the window",
    ),
    "--places": dict(
        type=int, default=settings.LEADERBOARD_SIZE, help="number of rows to show"
    ),
    "--lines": dict(required=True, help="Parquet lines offered to the catalog"),
    "--data": dict(required=True, help="folder of exported Parquet tables"),
    "--output": dict(
        help="new folder for the result as Parquet (default: show the first rows)"
    ),
    "destination": dict(help="folder to write to"),
    "content_ids": dict(type=int, nargs="+"),
    "table": dict(choices=STREAMED_TABLES),
    "name": dict(help="name of a function in playtide.plans"),
}
_STREAM_OPTIONS = ("--topic", "--topic-options", "--progress", "--once")
_SOURCE_OPTIONS = ("--source", "--source-options")
_CATALOG_OPTIONS = (*_SOURCE_OPTIONS, "--catalog")
_ANALYTICS_OPTIONS = ("--analytics", "--analytics-table", "--analytics-options")


class Run:
    """Command context that builds sources and sinks from the parsed arguments."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args
        self.as_of = getattr(args, "as_of", None) or datetime.now(UTC)
        self.warehouse = (
            Warehouse(Folder(spark, args.warehouse)) if "warehouse" in args else None
        )

    def topic(self) -> Topic:
        url = urlparse(self.args.topic)
        options = _read_options_file(self.args.topic_options)
        if url.scheme == "kafka":
            return KafkaTopic(self.spark, url.netloc, url.path.lstrip("/"), options)
        return FolderTopic(Folder(self.spark, self.args.topic), options=options)

    def source(self) -> Database:
        return Database(
            self.spark, self.args.source, _read_options_file(self.args.source_options)
        )

    def source_rows(self) -> DataFrame:
        if not self.args.source:
            return self.spark.read.schema(schemas.SOURCE_EVENTS_SCHEMA).parquet(
                self.args.events
            )
        if "start" not in self.args:
            return self.source().read_by_key(self.args.events, "id")
        return self.source().read_history(
            self.args.events, *map(parse_instant, (self.args.start, self.args.end))
        )

    def catalog(self) -> DataFrame:
        if not self.args.catalog:
            return self.warehouse.catalog.read()
        return (
            self.source().read(self.args.catalog)
            if self.args.source
            else self.spark.read.parquet(self.args.catalog)
        )

    def analytics(self) -> EventSink:
        if not self.args.analytics:
            return self.warehouse.analytics
        database = Database(
            self.spark,
            self.args.analytics,
            _read_options_file(self.args.analytics_options),
        )
        table = self.args.analytics_table
        return DatabaseTable(
            database, table, self.warehouse.folder / "receipts" / table
        )

    def store(self) -> KeyValueStore:
        return (
            RedisStore(self.args.store)
            if self.args.store
            else self.warehouse.stand_in_store
        )

    def receiver(self) -> Receiver:
        return (
            HttpReceiver(self.args.receiver)
            if self.args.receiver
            else self.warehouse.stand_in_receiver
        )

    def stream(self, job: StreamJob, starting_position: str) -> None:
        trigger_interval = None if self.args.once else settings.LIVE_TRIGGER
        job.run(
            self.topic(),
            Folder(self.spark, self.args.progress),
            starting_position,
            trigger_interval,
        )


COMMANDS: dict[str, tuple[Callable[[Run], None], tuple[str, ...]]] = {}


def command(*options: str):
    def register(handler: Callable[[Run], None]):
        COMMANDS[handler.__name__.replace("_", "-")] = handler, options
        return handler

    return register


@command(
    "--warehouse",
    *_STREAM_OPTIONS,
    "--starting",
    *_CATALOG_OPTIONS,
    *_ANALYTICS_OPTIONS,
    "--exactly-once",
)
def ingest(run: Run) -> None:
    """Stream enriched inserts into the analytics table. Starts from the earliest offset by default."""
    warehouse = run.warehouse
    if run.args.exactly_once:
        job = ClaimingIngest(
            run.catalog,
            warehouse.stored_ids,
            Destinations(run.analytics()),
            warehouse.quarantine,
        )
    else:
        job = Ingest(run.catalog, run.analytics(), warehouse.quarantine)
    run.stream(job, run.args.starting or EARLIEST)


@command(
    "--warehouse",
    *_STREAM_OPTIONS,
    "--starting",
    *_CATALOG_OPTIONS,
    *_ANALYTICS_OPTIONS,
    "--store",
    "--receiver",
    "--retry",
)
def fanout(run: Run) -> None:
    """Stream inserts to the analytics table, serving store and receiver. Starts from the latest offset by default."""
    monitor = ServingMonitor(run.warehouse.folder / "latency", run.topic())
    job = FanOut.into(
        run.warehouse,
        run.catalog,
        run.store(),
        run.receiver(),
        monitor,
        run.analytics(),
        run.args.retry,
    )
    run.stream(job, run.args.starting or LATEST)


@command("table", "--warehouse", *_STREAM_OPTIONS, *_CATALOG_OPTIONS)
def maintain(run: Run) -> None:
    """Incrementally update a derived table from the topic."""
    run.stream(
        STREAMED_TABLES[run.args.table](
            run.warehouse.folder / run.args.table, run.catalog
        ),
        EARLIEST,
    )


@command(
    "--warehouse",
    "--start",
    "--end",
    "--events",
    *_CATALOG_OPTIONS,
    *_ANALYTICS_OPTIONS,
    "--store",
    "--as-of",
    "--exactly-once",
)
def backfill(run: Run) -> None:
    """Backfill a time range into the analytics table and serving store, skipping already processed events."""
    warehouse = run.warehouse
    destinations = Destinations(run.analytics(), warehouse.views, run.store())
    if run.args.exactly_once:
        job = ExactlyOnceBackfill(warehouse.stored_ids, destinations, warehouse.ledger)
    else:
        job = Backfill(warehouse.ledger, destinations)
    inserted_count = job.run_range(
        as_events(run.source_rows()),
        run.catalog(),
        run.args.start,
        run.args.end,
        run.as_of,
    )
    print(f"{inserted_count} rows inserted")


@command("--warehouse", "--as-of", "--minutes", "--places", "--store")
def leaderboard(run: Run) -> None:
    """Rebuild the trailing-window leaderboard from unexpired buckets, publish it and show the top entries."""
    buckets = run.warehouse.views.live_buckets(run.as_of)
    top_n = run.args.places
    rebuild_leaderboard(
        buckets, run.warehouse.board, run.as_of, run.args.minutes, top_n, run.store()
    ).show(top_n)


@command("content_ids", "--warehouse", "--as-of")
def latest(run: Run) -> None:
    """Show the latest event for each of the given content IDs."""
    requested_ids = run.spark.createDataFrame(
        [(content_id,) for content_id in run.args.content_ids], "content_id bigint"
    )
    run.warehouse.views.latest_events(requested_ids, run.as_of).show(
        len(run.args.content_ids), truncate=False
    )


@command("--warehouse")
def recent(run: Run) -> None:
    """Show the five most recent rows in the analytics table."""
    get_latest_events(run.warehouse.analytics.events()).show(truncate=False)


@command("--warehouse", "--store")
def republish(run: Run) -> None:
    """Republish all counters, latest events and buckets to restore the serving store after data loss."""
    publish(run.warehouse.views.entries(), run.store())


@command("--warehouse", "--receiver", "--as-of")
def resend(run: Run) -> None:
    """Resend unacknowledged streamed events to the receiver one at a time, regardless of age."""
    sender = IdempotentSender(run.receiver(), run.warehouse.calls)
    print(
        f"{run.warehouse.outbox(run.receiver()).resend(sender, run.as_of)} events sent"
    )


@command("--warehouse", "--users")
def purge(run: Run) -> None:
    """Delete the given users' events from the analytics table, counters, buckets and latest events."""
    print(
        f"{purge_users(run.warehouse, run.spark.read.parquet(run.args.users))} rows removed"
    )


@command("--warehouse", "--lines", *_CATALOG_OPTIONS)
def load_content(run: Run) -> None:
    """Add new titles to the warehouse catalog, initializing it from --catalog if it doesn't exist."""
    create_catalog(run.warehouse.catalog, run.catalog())
    lines = run.spark.read.schema(schemas.CONTENT_LOADS_SCHEMA).parquet(run.args.lines)
    print(
        f"{load_titles(run.warehouse.catalog, run.warehouse.rejected_lines, lines)} titles added"
    )


@command("--warehouse", *_CATALOG_OPTIONS)
def repair(run: Run) -> None:
    """Re-enrich analytics rows that had no catalog match when they were written."""
    print(
        f"{maintenance.repair_unmatched(run.warehouse.analytics, run.catalog())} rows repaired"
    )


@command("--warehouse", *_CATALOG_OPTIONS)
def recover(run: Run) -> None:
    """Move quarantined inserts wrapped in a schema envelope into the analytics table."""
    recovered = maintenance.recover_wrapped_inserts(
        run.warehouse.quarantine, run.warehouse.analytics, run.catalog()
    )
    print(f"{recovered.count()} events recovered")


@command("--warehouse", "--as-of")
def compact(run: Run) -> None:
    """Deduplicate the analytics table, drop expired ledger markers and compact files."""
    maintenance.compact_analytics(run.warehouse.analytics)
    run.warehouse.ledger.shrink(run.as_of)
    run.warehouse.views.contents.compact()
    for name, job_factory in STREAMED_TABLES.items():
        job_factory(run.warehouse.folder / name, run.warehouse.catalog.read).compact()


@command("destination", "--events", *_SOURCE_OPTIONS, "--as-of")
def capture(run: Run) -> None:
    """Publish source rows to a topic folder as CDC insert messages."""
    FolderTopic(Folder(run.spark, run.args.destination)).publish(
        encode_inserts(run.source_rows(), run.as_of)
    )


@command("destination", "--events", *_SOURCE_OPTIONS)
def export(run: Run) -> None:
    """Export the event history so that reading the files in name order yields ascending event IDs."""
    export_in_order(as_events(run.source_rows()), run.args.destination)


@command("--warehouse", "--events", *_CATALOG_OPTIONS, *_ANALYTICS_OPTIONS)
def extract(run: Run) -> None:
    """Enrich a consistent snapshot of the source database and append it to the analytics database."""
    if not (run.args.source and run.args.catalog and run.args.analytics):
        raise SystemExit("extract needs --source, --catalog and --analytics.")
    print(
        f"{extract_snapshot(run.source(), run.args.events, run.args.catalog, run.analytics())} rows appended"
    )


@command("name", "--data", "--output")
def plan(run: Run) -> None:
    """Run a predefined plan on a folder of exported tables."""
    plans = all_plans()
    if run.args.name not in plans:
        raise SystemExit(f"Unknown plan. Choose from: {', '.join(sorted(plans))}")
    result = plans[run.args.name](run.spark, run.args.data)
    if run.args.output:
        result.write.parquet(run.args.output)
    else:
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="playtide", description="Engagement analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playtide").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    with transient_stages():
        handler(
            Run(
                SparkSession.getActiveSession()
                or create_session(f"playtide {args.command}"),
                args,
            )
        )


def _read_options_file(path: str | None) -> dict[str, str]:
    """Read options from a JSON file, which keeps passwords off the command line."""
    return json.loads(Path(path).read_text()) if path else {}
