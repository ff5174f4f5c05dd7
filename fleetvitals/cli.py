"""Command-line interface for running the monitoring jobs from a scheduler: ``python -m fleetvitals --help``."""

import argparse
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.history import StoredHistory
from fleetvitals.jobs import (
    collect,
    cycle,
    export,
    ingest,
    maintenance,
    retention,
    sample,
    setup,
)
from fleetvitals.jobs.archive import ROLLUPS, Archive
from fleetvitals.operators.intervals import ROLLUP_MINUTES
from fleetvitals.operators.snapshots import RETENTION_DAYS
from fleetvitals.partitioning import with_min_shuffle_partitions
from fleetvitals.reports import Reports
from fleetvitals.session import build_session
from fleetvitals.sources.feeds import Feeds
from fleetvitals.sources.folders import Folder
from fleetvitals.sources.period import Period
from fleetvitals.sources.report_files import (
    FORMATS,
    QUOTING,
    publishing,
    write_report,
    write_rows,
)
from fleetvitals.sources.schemas import FEED_SCHEMAS
from fleetvitals.store.layout import HISTORY_TABLES, Store
from fleetvitals.store.table import Table
from fleetvitals.streaming import history, live
from fleetvitals.streaming.runner import Pace
from fleetvitals.views import query_store

LIVE_REPORTS = {
    "memory": live.memory_report,
    "counters": live.counter_report,
    "waits": live.wait_rollup,
    "slow-reads": live.slow_read_alerts,
    "programs": live.load_by_program,
    "blocking": live.BlockingEpisodes,
}

OPTIONS = {
    "feeds": {"required": True, "help": "folder of typed feeds"},
    "store": {"required": True, "help": "folder of the monitoring store"},
    "landing": {
        "required": True,
        "help": "folder with one subfolder of text files per feed",
    },
    "output": {"required": True, "help": "folder for the results"},
    "report": {
        "required": True,
        "choices": LIVE_REPORTS,
        "help": "the report to keep current",
    },
    "as-of": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "the present, on the servers' clock",
    },
    "since": {
        "type": datetime.fromisoformat,
        "help": "only read snapshots from this date on",
    },
    "days": {"type": int, "default": RETENTION_DAYS, "help": "days of history to keep"},
    "minutes": {
        "type": int,
        "default": ROLLUP_MINUTES,
        "help": "granularity of the exported rollups",
    },
    "widths": {
        "type": int,
        "nargs": "+",
        "help": "all interval widths, in minutes; a new store gets 5",
    },
    "counter-rules": {
        "help": "CSV file, with a header, of counter rules to add or change"
    },
    "wait-rules": {"help": "CSV file, with a header, of wait rules to add or change"},
    "sql": {
        "required": True,
        "help": "a query over the report views and the store's tables",
    },
    "archive": {
        "required": True,
        "help": "folder of the hourly summaries that outlive retention",
    },
    "format": {
        "choices": FORMATS,
        "default": "csv",
        "help": "format of the exported files",
    },
    "every": {
        "type": int,
        "help": "seconds between batches; without it, stop once caught up",
    },
}

COMMANDS = {
    "ingest": ("turn landed text files into typed feeds", ["landing", "feeds"]),
    "check": (
        "record feed rows that violate the store's constraints",
        ["feeds", "store", "since"],
    ),
    "setup": ("create the store's missing tables", ["feeds", "store", "widths"]),
    "configure": (
        "change a store's rules and widths",
        ["store", "counter-rules", "wait-rules", "widths"],
    ),
    "collect": ("store the snapshots that have landed", ["feeds", "store", "since"]),
    "sample": (
        "store the sampled requests that have landed",
        ["feeds", "store", "since"],
    ),
    "stream-collect": ("store snapshots as they land", ["feeds", "store", "every"]),
    "stream-sample": (
        "store sampled requests as they land",
        ["feeds", "store", "every"],
    ),
    "stream-report": (
        "keep a report table current as feeds land",
        ["feeds", "report", "output", "every"],
    ),
    "refresh-waits": (
        "bring a stored hourly wait rollup up to date",
        ["feeds", "output"],
    ),
    "expire": ("remove snapshots that are past retention", ["store", "as-of", "days"]),
    "archive": (
        "summarise the snapshots past retention, then remove them",
        ["store", "archive", "as-of", "days"],
    ),
    "compact": ("merge the history tables' small files", ["store"]),
    "export": (
        "write the five reports",
        ["store", "output", "as-of", "since", "format", "minutes"],
    ),
    "export-trends": (
        "write the hourly reports over archive and store",
        ["store", "archive", "output", "format"],
    ),
    "query": (
        "write the answer to a SQL query over the store",
        ["store", "sql", "as-of", "output", "format"],
    ),
    "cycle": (
        "set up, collect, expire and export",
        ["feeds", "store", "output", "as-of", "days", "minutes"],
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    run(parse(argv), build_session())


def parse(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        "fleetvitals", description="Jobs of the database fleet monitor."
    )
    parser.set_defaults(feeds="", store="", since=None, every=None)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (help_text, options) in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser.parse_args(argv)


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    period = Period.since(args.since.date()) if args.since else None
    feeds = Feeds(spark, args.feeds, period=period)
    store = Store(spark, args.store)
    trigger = Pace(every=timedelta(seconds=args.every) if args.every else None)
    match args.command:
        case "ingest":
            ingest.ingest_text_feeds(args.landing, feeds)
        case "check":
            ingest.check_constraints(feeds, store)
        case "setup":
            setup.setup_store(feeds, store, args.widths)
        case "configure":
            counter_changes = _read_rule_changes(
                spark, "counter_rules", args.counter_rules
            )
            wait_changes = _read_rule_changes(spark, "wait_rules", args.wait_rules)
            setup.reconfigure_store(store, counter_changes, wait_changes, args.widths)
        case "collect":
            collect.collect_snapshots(feeds, store)
        case "sample":
            sample.sample_requests(feeds, store)
        case "stream-collect":
            history.stream_snapshots(feeds, store, trigger).awaitTermination()
        case "stream-sample":
            history.stream_requests(feeds, store, trigger).awaitTermination()
        case "stream-report":
            LIVE_REPORTS[args.report](feeds, args.output).start(
                trigger
            ).awaitTermination()
        case "refresh-waits":
            maintenance.refresh_wait_rollup(
                feeds, Table(Folder(spark, args.output), dated_by="report_time")
            )
        case "expire":
            retention.apply_retention(store, args.as_of, args.days)
        case "archive":
            Archive(store, args.archive).take_expired(args.as_of, args.days)
        case "compact":
            for name in HISTORY_TABLES:
                maintenance.compact_table(store[name])
        case "export":
            reports = Reports(StoredHistory(store, period))
            export.export_reports(
                reports, args.output, args.as_of, args.format, args.minutes
            )
        case "export-trends":
            with publishing(spark, args.output) as staging:
                archive = Archive(store, args.archive)
                for name in ROLLUPS:
                    write_report(
                        with_min_shuffle_partitions(
                            archive.report(name), archive.tasks(name)
                        ),
                        name,
                        staging,
                        args.format,
                    )
        case "query":
            write_rows(
                query_store(store, args.sql, args.as_of),
                Folder(spark, args.output),
                args.format,
            )
        case "cycle":
            cycle.run_monitor_cycle(
                feeds, store, args.output, args.as_of, args.days, args.minutes
            )


def _read_rule_changes(
    spark: SparkSession, feed_name: str, path: str | None
) -> DataFrame | None:
    reader = spark.read.schema(FEED_SCHEMAS[feed_name]).options(**QUOTING)
    return (
        reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
        if path
        else None
    )
