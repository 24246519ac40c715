"""Ingest weekly housing statistics into a data lake, then build and query a warehouse."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from housetide.catalog import get_named_queries
from housetide.dashboard.panels import build_ad_hoc_panels, build_saved_panels
from housetide.dashboard.selections import filter_report
from housetide.dashboard.views import build_dashboard_views
from housetide.functions.dates import clock_value
from housetide.jobs.build import build
from housetide.jobs.compaction import compact
from housetide.jobs.ingest import ingest
from housetide.jobs.publish import CONSOLIDATED_TABLE, publish
from housetide.jobs.refresh import refresh
from housetide.jobs.withdrawal import withdraw
from housetide.plans.marts import PRICE_REPORT
from housetide.quality.lines import validate_lines
from housetide.session import start_session
from housetide.sources.deliveries import (
    land_deliveries,
    read_deliveries,
    stream_deliveries,
)
from housetide.sources.inputs import SELECTION_SCHEMA
from housetide.sources.lake import Lake, UnreadableLakeError
from housetide.sources.lock import LocationBusyError
from housetide.sources.merge_table import MergeTable
from housetide.sources.snapshot import read_snapshot
from housetide.sources.warehouse import DEFAULT_DATABASE, Warehouse
from housetide.streaming.arrivals import load_arrivals

Command = Callable[[SparkSession, argparse.Namespace], None]

_OPTIONS = {
    "snapshot": {
        "required": True,
        "help": "a gzip, tab-separated file or a folder of them",
    },
    "landing": {
        "required": True,
        "help": "the folder in which Parquet deliveries arrive",
    },
    "at": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "the download's time in UTC",
    },
    "progress": {"required": True, "help": "where the stream keeps its checkpoint"},
    "lake": {"required": True, "help": "the folder of the Parquet lake"},
    "archive": {
        "help": "Parquet history that counts as part of the lake but is only read"
    },
    "target": {"required": True, "help": "an empty folder for the new lake"},
    "warehouse": {
        "required": True,
        "help": "the folder that holds the warehouse's tables",
    },
    "database": {
        "default": DEFAULT_DATABASE,
        "help": "the warehouse's name in the catalog",
    },
    "table": {
        "default": CONSOLIDATED_TABLE,
        "help": "the name of the consolidated table",
    },
    "states": {
        "help": "the list of states, as a CSV file with a header; the US's by default"
    },
    "reload-null-keys": {
        "action": "store_true",
        "help": "always append rows with a null key part",
    },
    "quarantine": {
        "required": True,
        "help": "the folder for faulty lines or withdrawn rows",
    },
    "accepted": {
        "required": True,
        "help": "a new folder for the other lines, as typed rows",
    },
    "data-dir": {"required": True, "help": "the folder of input tables"},
    "output": {
        "help": "a new folder for the result as Parquet; without it, rows are shown"
    },
    "state": {
        "action": "append",
        "default": [],
        "help": "a state's name; may be repeated",
    },
    "metro": {
        "action": "append",
        "default": [],
        "help": "a metro's name; may be repeated",
    },
    "since": {
        "type": date.fromisoformat,
        "help": "the first day on which a week may begin",
    },
    "until": {
        "type": date.fromisoformat,
        "help": "the last day on which a week may begin",
    },
    "saved": {"help": "a Parquet table of saved selections, to answer all of them"},
    "top": {"type": int, "default": 10, "help": "the length of each ranking"},
    "location": {"required": True, "help": "the folder of a table that takes upserts"},
}
_LAKE_OPTIONS = ("lake", "archive")
_WAREHOUSE_OPTIONS = ("warehouse", "database")
_SELECTION_OPTIONS = ("state", "metro", "since", "until")
_MAX_DISPLAY_ROWS = 60
_EXPECTED_ERRORS = (
    LocationBusyError,
    UnreadableLakeError,
    FileExistsError,
    FileNotFoundError,
    PermissionError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, reusing the active Spark session if there is one."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:28} {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("housetide").setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or start_session(), options)
    except _EXPECTED_ERRORS as error:
        raise SystemExit(f"housetide: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="housetide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *option_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in option_names:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "refresh",
        _refresh,
        "snapshot",
        *_LAKE_OPTIONS,
        *_WAREHOUSE_OPTIONS,
        "states",
        "reload-null-keys",
    )
    add_command("ingest", _ingest, "snapshot", *_LAKE_OPTIONS, "reload-null-keys")
    add_command("publish", _publish, *_LAKE_OPTIONS, *_WAREHOUSE_OPTIONS, "table")
    add_command("build", _build, *_WAREHOUSE_OPTIONS, "table", "states")
    add_command("validate", _validate, "snapshot", "quarantine", "accepted")
    add_command("deliver", _deliver, "snapshot", "landing", "at")
    add_command("arrivals", _arrivals, "landing", "progress", *_LAKE_OPTIONS)
    add_command("withdraw", _withdraw, *_LAKE_OPTIONS, "landing", "at", "quarantine")
    add_command("compact", _compact, *_LAKE_OPTIONS, "target")
    add_command("fold", _fold, "location")
    add_command("superseded", _superseded, *_WAREHOUSE_OPTIONS)
    add_command(
        "dashboard",
        _dashboard,
        *_WAREHOUSE_OPTIONS,
        *_SELECTION_OPTIONS,
        "top",
        "output",
    )
    add_command(
        "panels", _panels, *_WAREHOUSE_OPTIONS, *_SELECTION_OPTIONS, "saved", "output"
    )
    query_parser = add_command("query", _query, "data-dir", "output")
    query_parser.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="see the list command"
    )
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the weekly pipeline: ingest, publish and build."""
    lake = _get_lake(spark, options)
    warehouse = _get_warehouse(spark, options)
    refresh(
        options.snapshot, lake, warehouse, options.states, not options.reload_null_keys
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append a snapshot's new rows to the lake."""
    ingest(options.snapshot, _get_lake(spark, options), not options.reload_null_keys)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the consolidated table with the contents of the lake."""
    publish(_get_lake(spark, options), _get_warehouse(spark, options), options.table)


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the dimension, fact and report tables."""
    build(_get_warehouse(spark, options), options.states, options.table)


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Quarantine invalid snapshot lines, write valid ones as typed rows, and show error counts."""
    lines = read_snapshot(spark, options.snapshot).lines
    invalid_lines = validate_lines(lines, options.quarantine, options.accepted)
    invalid_lines.groupBy("fault").count().show()


def _deliver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a snapshot to the landing directory as a typed delivery for the streaming jobs."""
    df = read_snapshot(spark, options.snapshot).rows()
    land_deliveries(
        df.withColumn("delivered_at", clock_value(options.at)), options.landing
    )


def _arrivals(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append new rows from all deliveries received since the last checkpoint."""
    deliveries = stream_deliveries(spark, options.landing)
    load_arrivals(deliveries, options.progress, _get_lake(spark, options))


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll back a delivery from the lake and backfill its keys from later deliveries."""
    deliveries = read_deliveries(spark, options.landing)
    withdraw(_get_lake(spark, options), deliveries, options.at, options.quarantine)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a compacted copy of the lake, dropping exact duplicate rows."""
    compact(_get_lake(spark, options), Lake(spark, options.target))


def _fold(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact a table's upserts into one directory and list the superseded directories."""
    table = MergeTable.at(spark, options.location)
    table.compact()
    print(*table.superseded_folders(), sep="\n")


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the warehouse's superseded directories."""
    print(*_get_warehouse(spark, options).superseded_folders(), sep="\n")


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Output rankings and weekly trends from the stored report, filtered by state, metro and date."""
    report = _get_warehouse(spark, options).table(PRICE_REPORT)
    filtered_report = filter_report(
        report, options.state, options.metro, options.since, options.until
    )
    for name, df in build_dashboard_views(filtered_report, options.top).items():
        if options.output:
            df.write.parquet(f"{options.output}/{name}")
        else:
            print(name)
            df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _panels(spark: SparkSession, options: argparse.Namespace) -> None:
    """Output the dashboard panels as one table, for an ad hoc selection or all saved selections."""
    filter_args = [getattr(options, name) for name in _SELECTION_OPTIONS]
    if options.saved and any(filter_args):
        raise SystemExit("housetide: give either --saved, or states, metros and dates")
    warehouse = _get_warehouse(spark, options)
    if options.saved:
        df = build_saved_panels(
            warehouse, spark.read.schema(SELECTION_SCHEMA).parquet(options.saved)
        )
    else:
        df = build_ad_hoc_panels(warehouse, *filter_args)
    _write_or_show(df, options.output)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a directory of input tables."""
    _write_or_show(
        get_named_queries()[options.name](spark, options.data_dir), options.output
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _get_lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    return Lake(spark, options.lake, options.archive)


def _get_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database)
