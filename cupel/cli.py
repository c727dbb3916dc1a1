"""Run a pipeline stage, maintenance job or predefined plan against the given locations."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from cupel.analytics import dashboards, lookups
from cupel.jobs import gold_upkeep, rebuilds
from cupel.jobs.compaction import compact_archive
from cupel.jobs.erasure import erase_companies
from cupel.jobs.retention import expire_records, get_partitioned_topic
from cupel.jobs.schema_audit import audit_records
from cupel.jobs.strict_scan import scan_strictly
from cupel.locations import Location
from cupel.plans.catalog import all_plans
from cupel.rules import COLLECT_ROUTE, EVENT_SUBJECT, EVENTS_ROUTE, RETENTION_DAYS
from cupel.session import build_session
from cupel.sinks.database import Database
from cupel.sinks.keyed import StoredEvents
from cupel.sinks.tables import ExpiringTable
from cupel.sinks.topics import FolderTopic, kafka_writer
from cupel.sinks.versions import PartitionedTable, VersionedTable
from cupel.sources.files import list_hidden_files, lines_as_records, read_json_lines
from cupel.sources.objects import objects_as_records, read_object_tree
from cupel.sources.registry import latest_schema
from cupel.sources.tables import SCHEMAS, read_extract
from cupel.sources.topics import (
    LOG_SCHEMA,
    read_log,
    split_kafka_address,
    stream_parquet,
    stream_topic,
)
from cupel.streaming import rollups
from cupel.streaming.alerts import AlertRule, ErrorRateAlerts
from cupel.streaming.delivery import (
    BusinessDelivery,
    BusinessRollupDelivery,
    GoldDelivery,
    HourlySummaryDelivery,
)
from cupel.streaming.direct import DirectLoad
from cupel.streaming.gold import GapFill, GoldStage
from cupel.streaming.horizon import HorizonDedupStage
from cupel.streaming.ingestion import (
    ArchiveIngestion,
    EnvelopeBackfill,
    RequestIngestion,
)
from cupel.streaming.layers import MedallionPipeline
from cupel.streaming.redrive import DeadLetterRedrive, dead_letters_to_records
from cupel.streaming.sessions import LoginMatchStage, UserSessionStage
from cupel.streaming.silver import SilverStage
from cupel.streaming.stage import Stage, start_query

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame | None]

FOLLOWERS = {
    "activity": rollups.CompanyTypeActivityStage,
    "hourly-summary": rollups.HourlySummaryStage,
    "company-analytics": rollups.CompanyAnalyticsStage,
    "event-type-summary": rollups.EventTypeSummaryStage,
    "analytics-feed": rollups.AnalyticsFeed,
    "error-alerts": ErrorRateAlerts,
    "horizon-dedup": HorizonDedupStage,
    "user-sessions": UserSessionStage,
    "logins": LoginMatchStage,
}

DELIVERIES = {
    "gold": GoldDelivery,
    "business": BusinessDelivery,
    "hourly-summary": HourlySummaryDelivery,
    "business-rollups": BusinessRollupDelivery,
}

# Maps each rewrite name to its job function and input table type.
REWRITES = {
    "hourly-summary": (rebuilds.backfill_hourly_summary, "raw_log"),
    "event-time-summary": (rebuilds.rebuild_event_time_summary, "gold_events"),
    "company-analytics": (rebuilds.rebuild_company_analytics, "business_events"),
    "event-type-summary": (rebuilds.rebuild_event_type_summary, "business_events"),
    "gold-by-month": (gold_upkeep.partition_by_month, "gold_events"),
    "gold-rescored": (gold_upkeep.rescore, "gold_events"),
}


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


_KEY_VALUE_ARGS = {"type": _assignment, "nargs": "+", "default": []}

_OPTIONS = {
    "plan": {
        "choices": all_plans(),
        "metavar": "PLAN",
        "help": "one of those listed below",
    },
    "follower": {"choices": FOLLOWERS},
    "delivery": {"choices": DELIVERIES},
    "rewrite": {"choices": REWRITES},
    "--data": {"help": "folder of <table>.parquet extracts"},
    "--root": {"help": "folder for the stage's outputs and saved position"},
    "--output": {"help": "folder to write to"},
    "--topic": {"help": "folder topic, or kafka://<servers>/<topic>"},
    "--reader-options": {
        **_KEY_VALUE_ARGS,
        "metavar": "NAME=VALUE",
        "help": "such as maxOffsetsPerTrigger=1000000",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '30 seconds'"
    },
    "--requests": {"help": "folder of Parquet files with captured requests"},
    "--route": {
        "choices": (COLLECT_ROUTE, EVENTS_ROUTE),
        "help": "ingest only this route",
    },
    "--lines": {"help": "folder of JSON Lines files"},
    "--objects": {
        "help": "folder that holds the raw-events tree of one JSON file per event"
    },
    "--registry": {"help": "Parquet extract of the schema registry"},
    "--subject": {"default": EVENT_SUBJECT},
    "--seed": {"help": "existing event table to start from"},
    "--table": {"help": "Parquet data, or a table that a stage or job wrote"},
    "--table-names": {
        "nargs": "+",
        "default": [],
        "help": "names of the tables in the database",
    },
    "--business-table": {
        "help": "business event table, in any form that --table takes"
    },
    "--silver": {"help": "root folder of a silver stage"},
    "--ids": {"nargs": "+", "help": "event ids to ask about"},
    "--lookups": {"help": "Parquet data with lookup_id and wanted_id"},
    "--fragments": {
        "action": "store_true",
        "help": "match any part of an object's path",
    },
    "--company": {"help": "company id"},
    "--companies": {"nargs": "+", "help": "company ids"},
    "--start": {
        "type": datetime.fromisoformat,
        "help": "first event time, in ISO form with its zone",
    },
    "--end": {
        "type": datetime.fromisoformat,
        "help": "event time before which the period ends",
    },
    "--model-dir": {"help": "folder in which a plan saves its model or sketches"},
    "--analytics": {"action": "store_true", "help": "also publish the analytics feed"},
    "--forget-after": {
        "help": "age at which alert windows leave the state, such as '2 days'"
    },
    "--letters": {"help": "dead-letter table of a silver stage"},
    "--insert-only": {"action": "store_true", "help": "never update a stored row"},
    "--fail-on-bad-line": {"action": "store_true"},
    "--url": {"help": "JDBC URL"},
    "--properties": {
        "type": Path,
        "help": "JSON file with JDBC properties, such as user and password",
    },
    "--to": {"help": "kafka://<servers>/<topic>"},
    "--topics": {**_KEY_VALUE_ARGS, "metavar": "NAME=FOLDER"},
    "--days": {
        **_KEY_VALUE_ARGS,
        "metavar": "NAME=DAYS",
        "help": f"retentions; the defaults are {RETENTION_DAYS}",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "ISO time with its zone; the default is now",
    },
}

_COMMANDS: list[tuple[Command, str, str, str]] = []


def _command(
    required: str, optional: str = "", one_of: str = ""
) -> Callable[[Command], Command]:
    """Register a function as a subcommand. Each argument lists names from `_OPTIONS`, separated by spaces."""

    def register(function: Command) -> Command:
        _COMMANDS.append((function, required, optional, one_of))
        return function

    return register


@_command("plan --data", "--output --model-dir")
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined plan over a data folder."""
    plan = all_plans()[args.plan]
    options = {"model_dir": args.model_dir} if args.model_dir else {}
    if not options.keys() <= inspect.signature(plan).parameters.keys():
        raise SystemExit(f"{args.plan} saves no model, so it takes no --model-dir")
    return _write_if_requested(plan(spark, args.data, **options), args)


@_command("--requests --root", "--every --analytics")
def flow(spark: SparkSession, args: Namespace) -> None:
    """Run all stages from captured requests to the gold table."""
    pipeline = MedallionPipeline(spark, args.root, analytics=args.analytics)
    requests = _read_request_stream(spark, args)
    if args.every:
        pipeline.start(requests, args.every)
        spark.streams.awaitAnyTermination()
    else:
        pipeline.drain(requests)


@_command("--requests --root", "--route --every")
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish the events in captured requests to the bronze topic."""
    RequestIngestion(spark, args.root, args.route).start(
        _read_request_stream(spark, args), args.every
    ).awaitTermination()


@_command("--requests --root", "--every")
def archive(spark: SparkSession, args: Namespace) -> None:
    """Write the envelopes in captured requests to the raw archive."""
    ArchiveIngestion(spark, args.root).start(
        _read_request_stream(spark, args), args.every
    ).awaitTermination()


@_command("--lines --root")
def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the envelopes in JSON Lines files to the bronze topic, and count accepted and skipped lines."""
    stage = EnvelopeBackfill(spark, args.root)
    stage.load_folder(args.lines)
    _warn_of_hidden_files(spark, args.lines)
    return stage.line_counts()


@_command("--letters --table --root")
def redrive(spark: SparkSession, args: Namespace) -> None:
    """Repair dead letters and republish them to the bronze topic if they are missing from the gold table."""
    DeadLetterRedrive(spark, args.root, _read(spark, args.table, "gold_events")).load(
        _read_dead_letters(spark, args)
    )


@_command("--topic --root", "--every --reader-options")
def silver(spark: SparkSession, args: Namespace) -> None:
    """Stream the raw topic into the silver layer."""
    _consume(SilverStage(spark, args.root), args)


@_command("--topic --root", "--seed --insert-only --every --reader-options")
def gold(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream the silver topic into the gold table, and count the records consumed."""
    stage = (GapFill if args.insert_only else GoldStage)(spark, args.root)
    if args.seed:
        stage.seed(_read(spark, args.seed, "gold_events"))
    _consume(stage, args)
    return stage.consumed()


@_command(
    "delivery --topic --root --url",
    "--table-names --seed --properties --every --reader-options",
)
def deliver(spark: SparkSession, args: Namespace) -> None:
    """Stream updates to a database: gold and hourly-summary from the silver topic, the others from the raw topic."""
    properties = (
        json.loads(args.properties.read_text(encoding="utf-8"))
        if args.properties
        else {}
    )
    stage = DELIVERIES[args.delivery](
        spark, args.root, Database(args.url, properties), *args.table_names
    )
    _seed_summary(stage, args)
    _consume(stage, args)


@_command(
    "--registry --root",
    "--seed --every --reader-options",
    one_of="--topic --lines --objects",
)
def direct(spark: SparkSession, args: Namespace) -> None:
    """Load a topic, JSON Lines files or the raw archive directly into the business tables."""
    stage = DirectLoad(spark, args.root, _read(spark, args.registry, "schema_versions"))
    if args.seed:
        stage.seed(_read(spark, args.seed, "business_events"))
    if args.lines:
        stage.load_folder(args.lines, lines_as_records)
        _warn_of_hidden_files(spark, args.lines)
    elif args.objects:
        stage.load(objects_as_records(read_object_tree(spark, args.objects)))
    else:
        _consume(stage, args)


@_command("follower --topic --root", "--seed --forget-after --every --reader-options")
def follow(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a rollup, feed, alert table or session table from a topic."""
    stage_cls = FOLLOWERS[args.follower]
    stage_args = (
        [AlertRule(forget_after=args.forget_after)]
        if stage_cls is ErrorRateAlerts
        else []
    )
    stage = stage_cls(spark, args.root, *stage_args)
    _seed_summary(stage, args)
    _consume(stage, args)


@_command("--topic --to --root", "--every")
def relay(spark: SparkSession, args: Namespace) -> None:
    """Forward a folder topic to Kafka."""
    writer = kafka_writer(
        stream_topic(spark, args.topic), *split_kafka_address(args.to)
    )
    start_query(writer, args.root, args.every).awaitTermination()


@_command("--table")
def monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show summary metrics and the latest events of a gold table."""
    events = _read(spark, args.table, "gold_events")
    dashboards.overview(events).show()
    return dashboards.newest_events(events)


@_command("--table", "--company --start --end --output")
def events(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read only the events for a given company or time range from a live gold or business table."""
    return _write_if_requested(
        StoredEvents(Location(spark, args.table)).select(
            args.company, args.start, args.end
        ),
        args,
    )


@_command("--table --letters --topic", "--output", one_of="--ids --lookups")
def status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report whether events were processed, rejected, only accepted into the bronze topic, or not found."""
    layers = (
        _read(spark, args.table, "gold_events"),
        _read_dead_letters(spark, args),
        _read(spark, args.topic, "raw_log"),
    )
    return _write_if_requested(
        lookups.event_statuses(_build_lookups(spark, args), *layers), args
    )


@_command("--objects", "--fragments --output", one_of="--ids --lookups")
def lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch events from the raw archive by their ids."""
    lookup_fn = lookups.search_paths if args.fragments else lookups.fetch_events
    return _write_if_requested(
        lookup_fn(_build_lookups(spark, args), read_object_tree(spark, args.objects)),
        args,
    )


@_command("--topic --silver --table --objects", "--output", one_of="--ids --lookups")
def trace(spark: SparkSession, args: Namespace) -> DataFrame:
    """Trace events through the bronze topic, a silver stage, a gold table and the raw archive."""
    stage = SilverStage(spark, args.silver)
    traces = lookups.event_traces(
        _build_lookups(spark, args),
        _read(spark, args.topic, "raw_log"),
        stage.dead_letters.read(),
        stage.topic.read(),
        _read(spark, args.table, "gold_events"),
        read_object_tree(spark, args.objects),
    )
    return _write_if_requested(traces, args)


@_command("rewrite --table --output")
def rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild a summary, or rewrite the gold table."""
    job, table_type = REWRITES[args.rewrite]
    return job(_read(spark, args.table, table_type), args.output)


@_command("--lines --output", "--fail-on-bad-line")
def scan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the JSON Lines files that have no invalid lines, and report on each file."""
    _warn_of_hidden_files(spark, args.lines)
    return scan_strictly(
        read_json_lines(spark, args.lines), args.output, args.fail_on_bad_line
    )


@_command("--table --registry --output", "--subject")
def check_schema(spark: SparkSession, args: Namespace) -> None:
    """Validate a topic's records against the latest registered schema, and count the valid ones."""
    schema = latest_schema(_read(spark, args.registry, "schema_versions"), args.subject)
    print(
        json.dumps(
            audit_records(
                _read(spark, args.table, "raw_log"), schema, args.output
            ).counts
        )
    )


@_command("--objects", "--output")
def list_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the raw archive without opening its files."""
    return _write_if_requested(
        lookups.list_objects(read_object_tree(spark, args.objects)), args
    )


@_command("--objects --output")
def pack_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the raw archive to a few large files per day."""
    return compact_archive(read_object_tree(spark, args.objects), args.output)


@_command("--table")
def compact_table(spark: SparkSession, args: Namespace) -> None:
    """Compact a stage's event table into one snapshot, and list the folders that are no longer needed."""
    table = StoredEvents(Location(spark, args.table))
    table.compact()
    _print_removable(table.superseded())


@_command("--topics --output", "--as-of --days")
def expire(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply retention to copies of topics, and list the folders that are no longer needed."""
    topics = {name: Location(spark, folder) for name, folder in args.topics}
    report = expire_records(topics, args.output, *_resolve_retention(args))
    _print_removable(
        [
            folder
            for topic in topics.values()
            for folder in get_partitioned_topic(topic).superseded()
        ]
    )
    return report


@_command("--root", "--as-of --days")
def expire_flow(spark: SparkSession, args: Namespace) -> None:
    """Apply retention to a running pipeline's own topics, and list the folders that are no longer needed."""
    for topic in MedallionPipeline(spark, args.root).expire(*_resolve_retention(args)):
        _print_removable(topic.expired_folders())


@_command("--companies --table --business-table --objects --output")
def erase(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the event tables, their rollups and the archive, excluding the given companies' events."""
    tables = _read(spark, args.table, "gold_events"), _read(
        spark, args.business_table, "business_events"
    )
    previous_erasure = VersionedTable(Location(spark, args.objects))
    objects = (
        previous_erasure.read()
        if previous_erasure.versions()
        else read_object_tree(spark, args.objects)
    )
    return erase_companies(*tables, objects, args.companies, args.output)


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per registered function, using its docstring as the help text."""
    parser = ArgumentParser(prog="cupel", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for function, required, optional, one_of in _COMMANDS:
        command = subcommands.add_parser(
            function.__name__.replace("_", "-"),
            help=function.__doc__,
            description=function.__doc__,
            epilog=_format_plan_list() if function is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(run=function)
        for name in required.split():
            command.add_argument(
                name,
                **_OPTIONS[name],
                **({"required": True} if name.startswith("--") else {}),
            )
        exclusive_group = (
            command.add_mutually_exclusive_group(required=True) if one_of else None
        )
        for name in one_of.split():
            exclusive_group.add_argument(name, **_OPTIONS[name])
        for name in optional.split():
            command.add_argument(name, **_OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its report, if it returns one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("cupel").setLevel(logging.INFO)
    report = args.run(build_session(f"cupel {args.run.__name__}"), args)
    if report is not None:
        report.show(truncate=48)


def _format_plan_list() -> str:
    return "plans:\n" + "\n".join(
        f"  {name:30}{plan.__doc__.splitlines()[0]}"
        for name, plan in all_plans().items()
    )


def _consume(stage: Stage | ErrorRateAlerts, args: Namespace) -> None:
    records = stream_topic(stage.root.spark, args.topic, dict(args.reader_options))
    stage.start(records, args.every).awaitTermination()


def _read_request_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_parquet(spark, args.requests, SCHEMAS["api_requests"])


def _seed_summary(stage: Stage | ErrorRateAlerts, args: Namespace) -> None:
    if args.seed:
        if getattr(stage, "summarizes", None) is None:
            raise SystemExit("only a rollup of a stored table takes a --seed")
        stage.seed(_read(stage.root.spark, args.seed, stage.summarizes.name))


def _build_lookups(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.lookups:
        return _read(spark, args.lookups, "event_lookups")
    return spark.range(0, 1, numPartitions=1).select(
        posexplode(lit(args.ids)).alias("lookup_id", "wanted_id")
    )


def _read_dead_letters(spark: SparkSession, args: Namespace) -> DataFrame:
    return dead_letters_to_records(
        ExpiringTable(Location(spark, args.letters), clock="created_at").read()
    )


def _resolve_retention(args: Namespace) -> tuple[datetime, dict[str, int]]:
    return args.as_of or datetime.now(UTC), {
        **RETENTION_DAYS,
        **{name: int(days) for name, days in args.days},
    }


def _write_if_requested(df: DataFrame, args: Namespace) -> DataFrame:
    return (
        VersionedTable(Location(df.sparkSession, args.output)).replace(df)
        if args.output
        else df
    )


def _print_removable(folders: Sequence[str]) -> None:
    for folder in folders:
        print(f"removable: {folder}")


def _warn_of_hidden_files(spark: SparkSession, path: str) -> None:
    if Location(spark, path).glob("*"):
        for row in list_hidden_files(spark, path).toLocalIterator():
            logger.warning(
                "%s was skipped, because Spark hides names that start with _ or .",
                row.file_name,
            )


def _read(spark: SparkSession, path: str, table_type: str) -> DataFrame:
    """Read the current rows from a stage's event table or topic, a job's versioned table, or plain Parquet data."""
    location = Location(spark, path)
    if (table := StoredEvents(location)).is_written():
        return table.read()
    if (topic := FolderTopic(location)).batches():
        return topic.read(schema=LOG_SCHEMA)
    for partition in location.glob("version=*/{log_day,created_month}=*")[:1]:
        return PartitionedTable(
            location, partition.partition("/")[2].partition("=")[0]
        ).read()
    if (versioned := VersionedTable(location)).versions():
        return versioned.read()
    return (
        read_log(spark, path)
        if table_type == "raw_log"
        else read_extract(spark, path, table_type)
    )
