"""Run the playback jobs. Cluster settings come from spark-submit."""

from __future__ import annotations

import argparse
import importlib
import inspect
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from playlog.functions.clock import SECOND_MS
from playlog.operators.polls import DEFAULT_LINK_KEY
from playlog.operators.repeats import EXPIRY_MS
from playlog.operators.zones import DEFAULT_ZONE
from playlog.plans.chain import run_pipeline
from playlog.plans.erasure import erase
from playlog.plans.extract import extract
from playlog.plans.ingest import BACKFILL, ingest, resume_ingest
from playlog.plans.load import catch_up
from playlog.plans.maintenance import compact, remove_copies, repair_calendar
from playlog.plans.recovery import recover
from playlog.plans.retention import archive
from playlog.plans.star import PlayStarSchema
from playlog.schemas import POLL_SCHEMA, POLLED_EVENT_SCHEMA, DEDUP_KEY_SCHEMA
from playlog.settings import LATENESS_MS, SOURCE_FORMATS, IngestSettings, LoadSettings
from playlog.sources import files
from playlog.sources.play_tables import (
    FILE_ROWS,
    DatabaseSettings,
    ParquetPlayTable,
    open_play_table,
)
from playlog.sources.pruning import PrunableFolder
from playlog.sources.quarantine import message_quarantine
from playlog.sources.tables import create_file_stream_reader
from playlog.sources.topics import open_topic
from playlog.streaming import live_tables
from playlog.streaming.ingest import start_ingest
from playlog.streaming.late_ingest import start_late_ingest
from playlog.streaming.load import start_load
from playlog.streaming.republished import start_dedup_stream
from playlog.streaming.sessions import DeviceSessions
from playlog.streaming.sharing import SharingAlerts

DB_USER_ENV_VAR = "PLAYLOG_DB_USER"
DB_PASSWORD_ENV_VAR = "PLAYLOG_DB_PASSWORD"

_QUERY_PACKAGES = ("plans", "streaming", "reports", "models")
_TOPIC_TABLES = {
    "daily-summary": live_tables.DAILY_SUMMARY,
    "sliding-chart": live_tables.SLIDING_CHART,
    "topic-health": live_tables.TOPIC_HEALTH,
}
_EVENT_PROCESSORS = {"device-sessions": DeviceSessions, "sharing-alerts": SharingAlerts}
_LIVE_TABLE_NAMES = (
    *_TOPIC_TABLES,
    "clean-topic",
    "now-playing",
    "first-listens",
    *_EVENT_PROCESSORS,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public ``(spark, data_dir) -> DataFrame`` query functions, keyed by name."""
    queries = {}
    for package in (
        importlib.import_module(f"playlog.{name}") for name in _QUERY_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_local_public = (
                    function.__module__ == module.__name__ and not name.startswith("_")
                )
                hints = function.__annotations__
                is_query = list(hints) == ["spark", "data_dir", "return"]
                if is_local_public and is_query and hints["return"] == "DataFrame":
                    queries[name] = function
    return dict(sorted(queries.items()))


def _ingest_settings(args: argparse.Namespace) -> IngestSettings:
    return IngestSettings(
        source=args.source,
        topic=args.topic,
        state_dir=args.state_dir,
        expiry_ms=args.expiry_seconds * SECOND_MS,
        lateness_ms=args.lateness_seconds * SECOND_MS,
        link_key=args.link_key,
        source_format=args.source_format,
        kafka_options=dict(args.kafka_option),
    )


def _database_settings(args: argparse.Namespace) -> DatabaseSettings:
    user = os.environ.get(DB_USER_ENV_VAR)
    password = os.environ.get(DB_PASSWORD_ENV_VAR)
    return DatabaseSettings(args.database_url, args.table, user, password)


def _load_settings(args: argparse.Namespace) -> LoadSettings:
    table = _database_settings(args) if args.database_url else args.table
    return LoadSettings(
        args.topic, table, args.state_dir, args.time_zone, dict(args.kafka_option)
    )


def _show_or_write(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the polls in the landing directory as a single batch."""
    ingest(spark, _ingest_settings(args), args.load)


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the next batch of polls, deduplicating against the previous run's keys."""
    keys_df = (
        spark.read.schema(DEDUP_KEY_SCHEMA).parquet(args.saved_keys)
        if args.saved_keys
        else None
    )
    resume_ingest(spark, _ingest_settings(args), args.load, keys_df)


def _ingest_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream polls to the topic as they arrive."""
    start_stream = start_late_ingest if args.any_lateness else start_ingest
    start_stream(spark, _ingest_settings(args), drain=args.drain).awaitTermination()


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the plays that were quarantined only because of a missing field."""
    recover(spark, _ingest_settings(args))


def _open_existing_table(spark: SparkSession, path: str) -> ParquetPlayTable:
    if not files.exists(spark, path):
        raise ValueError(f"no play table at {path}")
    return ParquetPlayTable(spark, path)


def _maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact, deduplicate or repair the calendar columns of a Parquet play table in place."""
    table = _open_existing_table(spark, args.table)
    if args.job == "compact":
        report_df = compact(table, args.file_rows)
    elif args.job == "repair-calendar":
        report_df = repair_calendar(table).groupBy("status").count()
    else:
        report_df = remove_copies(table).groupBy("copies").count()
    _show_or_write(report_df, args.output)


def _star(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a directory of plays into the fact and dimension tables."""
    PlayStarSchema(spark, args.target).merge(
        _open_existing_table(spark, args.source).read(), args.load
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally copy plays from a database table to a Parquet table."""
    extract(spark, _database_settings(args), args.target)


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive old raw polls into a history of player states."""
    archive(spark, args.source, args.target, args.before)


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the given listeners from the polls, events and landing log, and output a report."""
    tables = [
        PrunableFolder(spark, path) for path in (args.polls, args.events, args.landings)
    ]
    _show_or_write(erase(spark.read.parquet(args.listeners), *tables), args.output)
    print(
        "The replaced files remain until you delete:",
        *(table.leftovers for table in tables),
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the topic into the play table."""
    start_load(spark, _load_settings(args), drain=args.drain).awaitTermination()


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill missing plays into the play table from the messages the topic retains."""
    settings = _load_settings(args)
    settings.check(spark)
    messages_df = open_topic(spark, settings.topic, settings.kafka_options).read()
    table = open_play_table(spark, settings.table)
    quarantine = message_quarantine(spark, settings.state_dir)
    catch_up(messages_df, table, quarantine, settings.time_zone)


def _chain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest, load and count plays per song and day."""
    counts_df = run_pipeline(
        spark, _ingest_settings(args), _load_settings(args), args.load
    )
    _show_or_write(counts_df, args.output)


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Continuously update a live table from a topic or a directory of polls or events."""
    name = args.name
    target = args.target
    drain = args.drain
    options = dict(args.kafka_option)
    if name in _TOPIC_TABLES:
        messages_df = open_topic(spark, args.source, options).read_stream()
        query = _TOPIC_TABLES[name].start(messages_df, target, drain=drain)
    elif name == "clean-topic":
        if not args.checkpoint:
            raise ValueError("clean-topic needs --checkpoint")
        messages_df = open_topic(spark, args.source, options).read_stream()
        target_topic = open_topic(spark, target, options)
        query = start_dedup_stream(
            messages_df, target_topic, args.checkpoint, drain=drain
        )
    elif name == "now-playing":
        polls_df = (
            create_file_stream_reader(spark).schema(POLL_SCHEMA).parquet(args.source)
        )
        query = live_tables.NOW_PLAYING.start(polls_df, target, drain=drain)
    else:
        events_df = (
            create_file_stream_reader(spark)
            .schema(POLLED_EVENT_SCHEMA)
            .parquet(args.source)
        )
        if name in _EVENT_PROCESSORS:
            query = _EVENT_PROCESSORS[name](spark, target).start(events_df, drain=drain)
        else:
            query = live_tables.FIRST_LISTENS.start(events_df, target, drain=drain)
    query.awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query against a data directory."""
    queries = discover_queries()
    if args.name not in queries:
        raise ValueError(
            f"there is no query {args.name!r}; the list command shows them all"
        )
    _show_or_write(queries[args.name](spark, args.data_dir), args.output)


def _key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _epoch_ms(text: str) -> int:
    parsed = datetime.fromisoformat(text)
    return round(parsed.replace(tzinfo=parsed.tzinfo or UTC).timestamp() * SECOND_MS)


def _build_parser() -> argparse.ArgumentParser:
    kafka, topic, polls, table, load_name, drain, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    kafka.add_argument(
        "--kafka-option",
        type=_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    topic.add_argument(
        "--topic", required=True, help="kafka://HOST:PORT/NAME, or a folder"
    )
    topic.add_argument(
        "--state-dir", required=True, help="for checkpoints and quarantines"
    )
    polls.add_argument("--source", required=True, help="the folder in which polls land")
    polls.add_argument(
        "--source-format", choices=SOURCE_FORMATS, default=SOURCE_FORMATS[0]
    )
    polls.add_argument("--expiry-seconds", type=int, default=EXPIRY_MS // SECOND_MS)
    polls.add_argument("--lateness-seconds", type=int, default=LATENESS_MS // SECOND_MS)
    polls.add_argument(
        "--link-key", default=DEFAULT_LINK_KEY, help="key of the context's URL"
    )
    table.add_argument(
        "--table", required=True, help="a folder, or a name in the database"
    )
    url_help = f"JDBC URL; signs in with ${DB_USER_ENV_VAR} and ${DB_PASSWORD_ENV_VAR}"
    table.add_argument("--database-url", help=url_help)
    table.add_argument("--time-zone", default=DEFAULT_ZONE)
    load_name.add_argument(
        "--load", default=BACKFILL, help="name of this run; reuse it for a retry"
    )
    drain.add_argument(
        "--drain", action="store_true", help="stop when the input is used up"
    )
    output.add_argument(
        "--output", help="new Parquet folder; by default a few rows are shown"
    )

    parser = argparse.ArgumentParser(prog="playlog", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("ingest", _ingest, polls, topic, kafka, load_name)
    resume_cmd = add_command("resume", _resume, polls, topic, kafka)
    resume_cmd.add_argument(
        "--load", required=True, help="name of this run; reuse it for a retry"
    )
    resume_cmd.add_argument(
        "--saved-keys", help="Parquet export of a key store to start from"
    )
    stream_cmd = add_command(
        "ingest-stream", _ingest_stream, polls, topic, kafka, drain
    )
    stream_cmd.add_argument(
        "--any-lateness", action="store_true", help="keep all keys, for late polls"
    )
    add_command("recover", _recover, polls, topic, kafka)
    maintain_cmd = add_command("maintain", _maintain, output)
    maintain_cmd.add_argument(
        "job", choices=("compact", "repair-calendar", "remove-copies")
    )
    maintain_cmd.add_argument("--table", required=True, help="the play table's folder")
    maintain_cmd.add_argument(
        "--file-rows", type=int, default=FILE_ROWS, help="most rows in a file"
    )
    star_cmd = add_command("star", _star)
    star_cmd.add_argument("--source", required=True, help="a folder of plays")
    star_cmd.add_argument(
        "--target", required=True, help="the folder of the four tables"
    )
    star_cmd.add_argument(
        "--load", required=True, help="name of this load; reuse it for a retry"
    )
    extract_cmd = add_command("extract", _extract)
    extract_cmd.add_argument("--database-url", required=True, help=url_help)
    extract_cmd.add_argument(
        "--table", required=True, help="the play table's name in the database"
    )
    extract_cmd.add_argument("--target", required=True, help="the folder of the copy")
    archive_cmd = add_command("archive", _archive)
    archive_cmd.add_argument(
        "--source", required=True, help="the Parquet folder of raw polls"
    )
    archive_cmd.add_argument(
        "--target", required=True, help="the folder of the history"
    )
    archive_cmd.add_argument(
        "--before", required=True, type=_epoch_ms, help="ISO time, else in UTC"
    )
    erase_cmd = add_command("erase", _erase, output)
    for dataset in ("polls", "events", "landings"):
        erase_cmd.add_argument(
            f"--{dataset}", required=True, help=f"the Parquet folder of {dataset}"
        )
    erase_cmd.add_argument(
        "--listeners", required=True, help="Parquet table of ids to erase"
    )
    add_command("load", _load, topic, kafka, table, drain)
    add_command("catch-up", _catch_up, topic, kafka, table)
    add_command("chain", _chain, polls, topic, kafka, table, load_name, output)
    follow_cmd = add_command("follow", _follow, kafka, drain)
    follow_cmd.add_argument("name", choices=_LIVE_TABLE_NAMES)
    follow_cmd.add_argument(
        "--source", required=True, help="the topic or folder to follow"
    )
    follow_cmd.add_argument(
        "--target", required=True, help="the table's folder, or the clean topic"
    )
    follow_cmd.add_argument(
        "--checkpoint", help="for clean-topic; tables keep their own"
    )
    query_cmd = add_command("query", _query, output)
    query_cmd.add_argument("name")
    query_cmd.add_argument(
        "--data-dir", required=True, help="folder of <table>.parquet"
    )
    subparsers.add_parser("list", help="List the queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return
    spark = SparkSession.builder.appName(f"playlog {args.command}").getOrCreate()
    try:
        args.run(spark, args)
    except ValueError as error:
        parser.error(str(error))
