"""Run the warehouse jobs: reports, exports, ledger loads, table maintenance and streams."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from gavelworks.catalog import LOOKUP_STREAMING_JOBS, STREAMING_JOBS, discover_jobs
from gavelworks.plans.exports.compaction import TARGET_FILE_BYTES, compact_days
from gavelworks.plans.exports.feeds import FEEDS, TimeRange, epoch_ms, feed_table
from gavelworks.plans.exports.payload_load import load_json_lines
from gavelworks.plans.exports.repair import repair_slices
from gavelworks.plans.exports.run import export_feeds
from gavelworks.plans.exports.settings import ExportSettings
from gavelworks.plans.ledger.current import get_current_table, upsert_fetch
from gavelworks.plans.ledger.normalise import load_fetch
from gavelworks.plans.ledger.schema_loads import LoadTarget, load_with_declared_schemas
from gavelworks.plans.monitoring.overdue import (
    STALENESS_THRESHOLD_MS,
    FeedFreshnessMonitor,
)
from gavelworks.plans.people.erasure import erase_people
from gavelworks.plans.warehouse.database import Database
from gavelworks.session import build_session
from gavelworks.sources.files import read_text
from gavelworks.sources.stored import StoredTable
from gavelworks.sources.tables import SCHEMAS, read_table

_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

_FOLDER_OPTIONS = {
    "--data": "folder of the input tables",
    "--home": "folder for the tables and the progress of this job",
    "--inbox": "folder in which files arrive, in a subfolder named after their table",
    "--table": "folder of a stored table",
    "--events": "folder of the exported event table",
    "--people": "folder of the exported people table",
    "--requests": "Parquet table with the distinct_id of everyone to be erased",
    "--lines": "folder of JSON-lines files",
}
_TIME_RANGE_OPTION = {
    "type": datetime.fromisoformat,
    "nargs": 2,
    "default": (),
    "metavar": ("START", "END"),
    "help": "range of the feed's clock, in UTC unless an offset is given; by default all",
}


def list_jobs(args: Namespace) -> None:
    """List the jobs that 'run' accepts."""
    for name, job in discover_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def run_job(args: Namespace) -> None:
    """Run a job over the input tables."""
    _output_result(discover_jobs()[args.job](build_session(), args.data), args)


def export(args: Namespace) -> None:
    """Export both feeds for one scheduled run, a time range, or the full history."""
    spark = build_session()
    settings_json = read_text(spark, args.settings) if args.settings else "{}"
    time_range = (
        TimeRange.of_run(args.at)
        if args.at
        else TimeRange(*map(epoch_ms, args.between))
    )
    _output_result(
        export_feeds(
            spark,
            args.data,
            ExportSettings.from_json(settings_json, args.home),
            time_range,
        ),
        args,
    )


def load_ledger(args: Namespace) -> None:
    """Append one normalised ledger batch and upsert it into the current-state table."""
    spark = build_session()
    batch_df = read_table(spark, args.data, "ledger_records")
    # The upsert is idempotent but the append is not, so the append runs last.
    upsert_fetch(get_current_table(spark, f"{args.home}/current"), batch_df)
    if args.entity:
        load_with_declared_schemas(
            batch_df,
            args.home,
            {entity: LoadTarget(*target) for entity, *target in args.entity},
        )
    else:
        load_fetch(batch_df, args.home, add_offset=args.legacy_times)


def load_json(args: Namespace) -> None:
    """Load JSON Lines using a schema file, quarantining records that fail validation."""
    spark = build_session()
    tables = (
        StoredTable(spark, f"{args.home}/{name}") for name in ("records", "refused")
    )
    load_json_lines(args.lines, args.schema, *tables, strict=args.strict)


def publish(args: Namespace) -> None:
    """Publish the input tables and their three views to a catalog database."""
    spark = build_session()
    database = Database(spark, args.database, args.home)
    for name in SCHEMAS:
        database.replace(name, read_table(spark, args.data, name))
    for name, folder in args.also:
        database.register(name, StoredTable(spark, folder))
    database.publish_views()


def check_feeds(args: Namespace) -> None:
    """Check feed freshness and alert once each time a feed becomes stale."""
    _output_result(
        FeedFreshnessMonitor(build_session(), args.home, args.limit_ms).check(
            args.data, args.at
        ),
        args,
    )


def erase(args: Namespace) -> None:
    """Erase people from the exported tables, including records under all their linked ids."""
    spark = build_session()
    tables = feed_table(spark, args.events), feed_table(spark, args.people)
    _output_result(erase_people(*tables, spark.read.parquet(args.requests)), args)


def repair(args: Namespace) -> None:
    """Reload missing or duplicated time slices in a feed table."""
    spark = build_session()
    feed = _FEEDS_BY_NAME[args.feed]
    source_df = read_table(spark, args.data, feed.source_table)
    time_range = TimeRange(*map(epoch_ms, args.between))
    _output_result(
        repair_slices(feed, source_df, feed_table(spark, args.table), time_range), args
    )


def compact(args: Namespace) -> None:
    """Compact the small files in a feed table."""
    _output_result(
        compact_days(feed_table(build_session(), args.table), args.target_bytes), args
    )


def list_unused(args: Namespace) -> None:
    """List the folders that a stored table no longer references."""
    for folder in StoredTable(build_session(), args.table).unused_folders():
        print(f"{args.table}/{folder}")


def stream(args: Namespace) -> None:
    """Run a streaming job on files arriving in the inbox directory."""
    if args.stream in STREAMING_JOBS:
        job = STREAMING_JOBS[args.stream](build_session(), args.home)
    elif args.data:
        job = LOOKUP_STREAMING_JOBS[args.stream](build_session(), args.home, args.data)
    else:
        raise SystemExit(f"the stream {args.stream} needs --data")
    job.state_partitions, job.files_per_batch = (
        args.state_partitions,
        args.files_per_batch,
    )
    job.run(args.inbox, live=not args.until_done)


def _output_result(df: DataFrame, args: Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gavelworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[Namespace], None], *path_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in path_options:
            subparser.add_argument(option, required=True, help=_FOLDER_OPTIONS[option])
        return subparser

    add_command("list", list_jobs)

    run_parser = add_command("run", run_job, "--data")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")

    export_parser = add_command("export", export, "--data", "--home")
    export_parser.add_argument(
        "--settings", help="JSON file with the export's settings"
    )
    time_group = export_parser.add_mutually_exclusive_group()
    time_group.add_argument(
        "--at", type=datetime.fromisoformat, help="execution time of a scheduled run"
    )
    time_group.add_argument("--between", **_TIME_RANGE_OPTION)

    ledger_parser = add_command("load-ledger", load_ledger, "--data", "--home")
    mode_group = ledger_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--legacy-times", action="store_true", help="add offsets to datetimes"
    )
    mode_group.add_argument(
        "--entity",
        nargs=3,
        action="append",
        metavar=("ENTITY", "TABLE", "SCHEMA_FILE"),
        help="load an entity's declared fields into a table; give it once per entity",
    )

    json_parser = add_command("load-json", load_json, "--lines", "--home")
    json_parser.add_argument("--schema", required=True, help="path of the schema file")
    json_parser.add_argument(
        "--strict", action="store_true", help="load nothing if a line misfits"
    )

    publish_parser = add_command("publish", publish, "--data", "--home")
    publish_parser.add_argument("database")
    publish_parser.add_argument(
        "--also",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "FOLDER"),
        help="give a name to a stored table, such as an exported feed",
    )

    check_parser = add_command("check-feeds", check_feeds, "--data", "--home")
    check_parser.add_argument(
        "--at", type=datetime.fromisoformat, help="time to check; by default now"
    )
    check_parser.add_argument("--limit-ms", type=int, default=STALENESS_THRESHOLD_MS)

    erase_parser = add_command("erase", erase, "--events", "--people", "--requests")

    repair_parser = add_command("repair", repair, "--data", "--table")
    repair_parser.add_argument("feed", choices=_FEEDS_BY_NAME)
    repair_parser.add_argument("--between", **_TIME_RANGE_OPTION)

    compact_parser = add_command("compact", compact, "--table")
    compact_parser.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)

    add_command("unused", list_unused, "--table")

    stream_parser = add_command("stream", stream, "--inbox", "--home")
    stream_parser.add_argument(
        "stream", choices=[*STREAMING_JOBS, *LOOKUP_STREAMING_JOBS]
    )
    stream_parser.add_argument("--data", help="folder of the tables that do not stream")
    stream_parser.add_argument(
        "--state-partitions", type=int, help="fixed at the stream's first start"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="by default 256 MB per core"
    )
    stream_parser.add_argument(
        "--until-done", action="store_true", help="stop when no file is left"
    )

    for command_parser in (
        run_parser,
        export_parser,
        check_parser,
        erase_parser,
        repair_parser,
        compact_parser,
    ):
        command_parser.add_argument(
            "--out", help="new folder for the result; else a sample is printed"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gavelworks").setLevel(logging.INFO)
    args.action(args)
