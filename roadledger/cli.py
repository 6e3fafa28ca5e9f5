"""Command-line interface. Each subcommand is a function whose parameters define its options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession

from roadledger.jobs import (
    archive_table,
    compaction,
    csv_archive,
    intake,
    snapshots,
    summaries,
)
from roadledger.queries.catalog import discover_queries
from roadledger.schema import LOCAL_ZONE
from roadledger.session import build_session
from roadledger.sources.feed import FEED_PAYLOADS, FEED_RECORDS
from roadledger.sources.locations import (
    ArrivingPolls,
    LandedPolls,
    open_archive_table,
    open_csv_archive,
)
from roadledger.sources.popups import MAP_PAGES
from roadledger.sources.sightings import Capture
from roadledger.sources.store import Store
from roadledger.sources.tables import read_table
from roadledger.streaming import archive as archive_streams
from roadledger.streaming import sightings as sighting_streams
from roadledger.streaming.batches import StreamRun

CAPTURES = {"payloads": FEED_PAYLOADS, "records": FEED_RECORDS, "pages": MAP_PAGES}
COMMANDS: dict[str, Callable[..., None]] = {}


def _capture(name: str) -> Capture:
    if name not in CAPTURES:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(CAPTURES)}")
    return CAPTURES[name]


def _local_time(text: str | None = None) -> datetime:
    """Parse an ISO timestamp into a naive datetime in the archive's time zone, defaulting to now."""
    zone = datetime.strptime(LOCAL_ZONE, "%z").tzinfo
    timestamp = (
        datetime.fromisoformat(text)
        if text
        else datetime.now(zone).replace(microsecond=0)
    )
    return (
        timestamp.astimezone(zone).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


OPTIONS = {
    "archive": (
        str,
        "CSV archive: a file, a folder of files, a .parquet table of lines, or a job's output",
    ),
    "table": (str, "archive table: Parquet, or a job's output"),
    "polls": (str, "landed polls: Parquet, or a folder of JSON payload files"),
    "capture": (
        _capture,
        f"form of the polls: {', '.join(CAPTURES)} (default: payloads)",
    ),
    "time_format": (
        str,
        'layout of the reported starts, such as "dd/MM/yyyy HH:mm" (default: yyyy-MM-dd HH:mm:ss)',
    ),
    "files_per_batch": (
        int,
        "most files that a stream takes in at once (default: all that have landed)",
    ),
    "output": (str, "location to write to"),
    "now": (
        _local_time,
        "ISO time at which the summaries end (default: the clock; for streams, the latest poll)",
    ),
    "polls_per_version": (int, "commit after so many polls (default: once, after all)"),
    "progress": (str, "location of the stream's checkpoint"),
    "interval": (
        str,
        'keep running and look for polls this often, such as "5 minutes"',
    ),
    "first_tick": (_local_time, "ISO time at which the timeline begins"),
    "exports": (str, "Parquet table of paged JSON address lists"),
    "listings": (str, "Parquet table of HTML address lists"),
    "types": (str, "Parquet table of address type codes"),
    "seed": (int, "seed of the random order"),
    "name": (str, "name of the query"),
    "tables": (str, "folder of Parquet tables"),
    "keep": (int, "number of latest versions to keep"),
}

# Factories for parameters that are not CLI options. Each factory's own parameters are exposed as options instead.
ARGUMENT_FACTORIES = {
    "spark": lambda: build_session(),
    "feed": LandedPolls,
    "inflow": ArrivingPolls,
    "run": StreamRun,
}


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a CLI subcommand."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def update_archive(
    spark: SparkSession, archive: str, feed: LandedPolls, output: str
) -> None:
    """Apply the next accepted poll to the CSV archive."""
    csv_archive.update_archive(
        open_csv_archive(spark, archive),
        feed.capture,
        feed.read(spark),
        Store(spark, output),
    )


@command
def catch_up_archive(
    spark: SparkSession,
    archive: str,
    feed: LandedPolls,
    output: str,
    polls_per_version: int | None = None,
) -> None:
    """Apply all new polls to the CSV archive."""
    seed = open_csv_archive(spark, archive)
    raw_polls = feed.read(spark)
    csv_archive.catch_up_archive(
        seed, feed.capture, raw_polls, Store(spark, output), polls_per_version
    )


@command
def daily_summary(
    spark: SparkSession, archive: str, output: str, now: datetime | None = None
) -> None:
    """Publish the daily series and the current counts."""
    summaries.publish_daily_summary(
        open_csv_archive(spark, archive), Store(spark, output), now or _local_time()
    )


@command
def conflict_timeline(
    spark: SparkSession, archive: str, output: str, now: datetime | None = None
) -> None:
    """Publish open conflicts and their coordinates at six-hour intervals."""
    summaries.publish_conflict_timeline(
        open_csv_archive(spark, archive), Store(spark, output), now or _local_time()
    )


@command
def refresh(
    spark: SparkSession,
    archive: str,
    feed: LandedPolls,
    output: str,
    now: datetime | None = None,
) -> None:
    """Update the CSV archive, publish all summaries and print control totals."""
    seed = open_csv_archive(spark, archive)
    raw_polls = feed.read(spark)
    version = summaries.refresh_outputs(
        seed, feed.capture, raw_polls, Store(spark, output), now or _local_time()
    )
    summaries.compute_control_totals(version).show()


@command
def build_snapshots(spark: SparkSession, feed: LandedPolls, output: str) -> None:
    """Store the accepted polls with one row per incident."""
    snapshots.build_snapshots(feed.capture, feed.read(spark), Store(spark, output))


@command
def popup_snapshots(
    spark: SparkSession, polls: str, output: str, time_format: str | None = None
) -> None:
    """Store all popups from the accepted map page polls."""
    snapshots.build_popup_snapshots(
        LandedPolls(polls, MAP_PAGES).read(spark), Store(spark, output), time_format
    )


@command
def upsert_table(
    spark: SparkSession, table: str, feed: LandedPolls, output: str
) -> None:
    """Merge new polls into the archive table."""
    seed = open_archive_table(spark, table)
    raw_polls = feed.read(spark)
    archive_table.upsert_polls(seed, feed.capture, raw_polls, Store(spark, output))


@command
def import_csv(spark: SparkSession, table: str, archive: str, output: str) -> None:
    """Merge a CSV archive into the archive table."""
    archive_table.import_csv(
        open_archive_table(spark, table),
        open_csv_archive(spark, archive),
        Store(spark, output),
    )


@command
def rebuild_table(spark: SparkSession, feed: LandedPolls, output: str) -> None:
    """Rebuild the archive table from polls only."""
    archive_table.rebuild(feed.capture, feed.read(spark), Store(spark, output))


@command
def repair_ends(spark: SparkSession, table: str, output: str) -> None:
    """Copy the archive table, replacing invalid end times with estimates so those incidents are counted again."""
    archive_table.repair_ends(open_archive_table(spark, table), Store(spark, output))


@command
def compact(spark: SparkSession, output: str) -> None:
    """Compact the small files that merges and streams write to an output."""
    compaction.compact(Store(spark, output))


@command
def export_csv(spark: SparkSession, table: str, output: str) -> None:
    """Publish the archive table as CSV."""
    csv_archive.export_archive(open_archive_table(spark, table), Store(spark, output))


@command
def collect_addresses(
    spark: SparkSession,
    exports: str,
    listings: str,
    types: str,
    output: str,
    seed: int = 42,
) -> None:
    """Merge raw proxy address lists into one shuffled list per run."""
    table_paths = {
        "proxy_exports": exports,
        "proxy_listings": listings,
        "proxy_types": types,
    }
    proxy_dfs = [read_table(spark, path, table) for table, path in table_paths.items()]
    intake.collect_proxy_lists(*proxy_dfs, Store(spark, output), seed)


@command
def stream_reconcile(
    spark: SparkSession, archive: str, inflow: ArrivingPolls, run: StreamRun
) -> None:
    """Update the archive as polls arrive."""
    archive_streams.reconcile(
        open_csv_archive(spark, archive), inflow.capture, inflow.stream(spark), run
    )


@command
def stream_open_counts(
    spark: SparkSession, table: str, inflow: ArrivingPolls, run: StreamRun
) -> None:
    """Publish open incident counts by class after every poll."""
    archive_streams.open_counts(
        open_archive_table(spark, table), inflow.capture, inflow.stream(spark), run
    )


@command
def stream_daily_summary(
    spark: SparkSession,
    table: str,
    inflow: ArrivingPolls,
    run: StreamRun,
    now: datetime | None = None,
) -> None:
    """Update the daily series as polls arrive."""
    archive_df = open_archive_table(spark, table)
    stream = inflow.stream(spark)
    archive_streams.daily_summary(archive_df, inflow.capture, stream, run, now)


@command
def stream_conflict_timeline(
    spark: SparkSession,
    table: str,
    inflow: ArrivingPolls,
    first_tick: datetime,
    run: StreamRun,
    now: datetime | None = None,
) -> None:
    """Extend the six-hourly map of open conflicts as polls arrive."""
    archive_df = open_archive_table(spark, table)
    stream = inflow.stream(spark)
    archive_streams.conflict_timeline(
        archive_df, inflow.capture, stream, run, first_tick, now
    )


@command
def stream_ingest(
    spark: SparkSession,
    polls: str,
    run: StreamRun,
    time_format: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Decode incoming payloads into a table of sightings."""
    source = ArrivingPolls(polls, FEED_PAYLOADS, time_format, files_per_batch)
    sighting_streams.ingest_payloads(source.stream(spark), run, source.capture)


@command
def stream_alerts(
    spark: SparkSession, table: str, inflow: ArrivingPolls, run: StreamRun
) -> None:
    """Emit one alert for each conflict that is not already in the archive."""
    archive_df = open_archive_table(spark, table)
    stream = inflow.stream(spark)
    sighting_streams.new_conflict_alerts(archive_df, inflow.capture, stream, run)


@command
def stream_section_activity(
    spark: SparkSession, inflow: ArrivingPolls, run: StreamRun
) -> None:
    """Count reports per road section in six-hour windows."""
    sighting_streams.section_activity(inflow.capture, inflow.stream(spark), run)


@command
def stream_latest_state(
    spark: SparkSession, inflow: ArrivingPolls, run: StreamRun
) -> None:
    """Track the latest reported status of every incident."""
    sighting_streams.latest_incident_state(inflow.capture, inflow.stream(spark), run)


@command
def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run a named query; write its result as Parquet, or print its first rows."""
    if name not in (queries := discover_queries()):
        raise SystemExit(f"there is no query {name}; list-queries shows them all")
    result = queries[name].run(spark, tables)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


@command
def list_queries() -> None:
    """Print the named queries."""
    for name, named_query in sorted(discover_queries().items()):
        print(f"{name}: {inspect.getdoc(named_query.run)}")


@command
def show_output(spark: SparkSession, output: str) -> None:
    """Print the folders that hold the current version of an output."""
    version = Store(spark, output).current()
    for name in version.datasets:
        for folder in version.folders(name):
            print(f"{name}\t{folder}")


@command
def show_superseded(spark: SparkSession, output: str, keep: int = 1) -> None:
    """Print the output folders that belong only to older versions or failed runs."""
    for folder in Store(spark, output).superseded_folders(keep):
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per registered command."""
    parser = argparse.ArgumentParser(
        prog="roadledger", description="Archive and summarise a road-incident feed."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        _add_options(
            subparsers.add_parser(
                name, help=function.__doc__, description=function.__doc__
            ),
            function,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    _call_with_options(COMMANDS[options["command"]], options)


def _add_options(parser: argparse.ArgumentParser, function: Callable[..., Any]) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        if name in ARGUMENT_FACTORIES:
            _add_options(parser, ARGUMENT_FACTORIES[name])
        else:
            arg_type, help_text = OPTIONS[name]
            flag = f"--{name.replace('_', '-')}"
            required = parameter.default is parameter.empty
            parser.add_argument(
                flag,
                type=arg_type,
                help=help_text,
                required=required,
                default=parameter.default,
            )


def _call_with_options(function: Callable[..., Any], options: dict[str, Any]) -> Any:
    return function(
        *(
            (
                _call_with_options(ARGUMENT_FACTORIES[name], options)
                if name in ARGUMENT_FACTORIES
                else options[name]
            )
            for name in inspect.signature(function).parameters
        )
    )
