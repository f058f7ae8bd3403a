"""Load, geolocate and analyse the event logs of an online game."""

from __future__ import annotations

import importlib
import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from playtrail import queries
from playtrail.jobs.archiving import archive_consumed
from playtrail.jobs.audits import audit_layers, reconcile_stage
from playtrail.jobs.changes import compact
from playtrail.jobs.erasure import forget_account
from playtrail.jobs.periodic import load_then_merge
from playtrail.jobs.repairs import replay_quarantine
from playtrail.jobs.views import publish_warehouse
from playtrail.plans.operations import BY_HAND, ON_SCHEDULE
from playtrail.schemas import LOCATIONS
from playtrail.session import build_session
from playtrail.sources.stage import Stage
from playtrail.sources.warehouse import Warehouse
from playtrail.streaming.job import every
from playtrail.streaming.live_tables import (
    ActivitySpells,
    GameSessions,
    HourlyActivity,
    LastSeen,
    LiveTable,
)
from playtrail.streaming.loaders import loaded_files_of
from playtrail.streaming.merge import ContinuousLoad


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions in ``playtrail.queries``, keyed by name."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(queries.__path__)
        if info.name != "common"
    )
    modules = (
        importlib.import_module(f"{queries.__name__}.{module_name}")
        for module_name in module_names
    )
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _list(_: Namespace) -> None:
    """List the built-in queries."""
    builtin_queries = sorted(get_builtin_queries().items())
    print(
        "".join(
            f"{name:31}{query.__doc__.splitlines()[0]}\n"
            for name, query in builtin_queries
        ),
        end="",
    )


def _query(args: Namespace) -> None:
    """Run a built-in query on a directory of input tables."""
    _write_or_show(
        get_builtin_queries()[args.name](build_session(), args.data_dir), args.output
    )


def _sql(args: Namespace) -> None:
    """Run a SQL statement against the warehouse tables."""
    spark = build_session()
    ranges = _read_ip_ranges(spark, args.locations) if args.locations else None
    publish_warehouse(Warehouse(spark, args.warehouse), ranges)
    _write_or_show(spark.sql(args.statement), args.output)


def _refresh(args: Namespace) -> None:
    """Load new files into the raw table, then merge the entire raw table into the enhanced table."""
    load_then_merge(*_load_deployment(args), ON_SCHEDULE if args.scheduled else BY_HAND)


def _stream(args: Namespace) -> None:
    """Ingest new files as typed rows and merge them incrementally into the enhanced table."""
    stage, ranges, warehouse = _load_deployment(args)
    continuous_load = ContinuousLoad(stage, ranges, warehouse)
    live_tables = (
        [HourlyActivity(warehouse, ranges), *_get_gamer_tables(warehouse)]
        if args.live_tables
        else []
    )
    downstream_jobs = [table.job() for table in live_tables]
    run_once = args.every is None
    for _ in [None] if run_once else every(timedelta(seconds=args.every)):
        continuous_load.catch_up(BY_HAND if run_once else ON_SCHEDULE)
        for job in downstream_jobs:
            job.catch_up()


def _audit(args: Namespace) -> None:
    """Reconcile the stage with the warehouse layers (read-only)."""
    audit = reconcile_stage if args.by_folder else audit_layers
    _write_or_show(audit(*_load_deployment(args)), args.output)


def _repair(args: Namespace) -> None:
    """Replay the quarantined files and records that a repairs table fixes."""
    spark = build_session()
    replayed = replay_quarantine(
        Warehouse(spark, args.warehouse), spark.read.parquet(args.repairs)
    )
    print(f"{replayed.count()} records landed")


def _archive(args: Namespace) -> None:
    """Archive consumed rows that were loaded before a UTC date or time."""
    archive_consumed(
        Warehouse(build_session(), args.warehouse), datetime.fromisoformat(args.before)
    )


def _erase(args: Namespace) -> None:
    """Delete an account from all tables."""
    forget_account(Warehouse(build_session(), args.warehouse), args.login)


def _compact(args: Namespace) -> None:
    """Compact small files in the tables that receive appends."""
    warehouse = Warehouse(build_session(), args.warehouse)
    log_tables = (
        warehouse.quarantine,
        warehouse.consumed_files,
        warehouse.task_runs,
        warehouse.pipe_polls,
    )
    ingest_tables = (warehouse.raw, warehouse.landing)
    gamer_tables = (
        table
        for live_table in _get_gamer_tables(warehouse)
        for table in live_table.tables
    )
    for table in (
        *ingest_tables,
        *map(loaded_files_of, ingest_tables),
        warehouse.enhanced,
        *log_tables,
        *gamer_tables,
    ):
        compact(table)


def _get_gamer_tables(warehouse: Warehouse) -> list[LiveTable]:
    return [
        table_cls(warehouse) for table_cls in (GameSessions, ActivitySpells, LastSeen)
    ]


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


def _read_ip_ranges(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOCATIONS).parquet(path)


def _load_deployment(args: Namespace) -> tuple[Stage, DataFrame, Warehouse]:
    spark = build_session()
    return (
        Stage(spark, args.stage),
        _read_ip_ranges(spark, args.locations),
        Warehouse(spark, args.warehouse),
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="playtrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *arguments: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    add_command("list", _list)
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(get_builtin_queries()), metavar="name"
    )
    query_parser.add_argument("data_dir")
    sql_parser = add_command("sql", _sql, "warehouse", "statement")
    sql_parser.add_argument(
        "--locations", help="a location table to show as ip_locations"
    )
    audit_parser = add_command("audit", _audit, "stage", "locations", "warehouse")
    audit_parser.add_argument(
        "--by-folder", action="store_true", help="count the layers per stage folder"
    )
    for command_parser in (query_parser, sql_parser, audit_parser):
        command_parser.add_argument(
            "--output", help="write all rows to this new Parquet folder"
        )
    refresh_parser = add_command("refresh", _refresh, "stage", "locations", "warehouse")
    refresh_parser.add_argument(
        "--scheduled", action="store_true", help="log the run as a scheduled one"
    )
    stream_parser = add_command("stream", _stream, "stage", "locations", "warehouse")
    stream_parser.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep running at this interval"
    )
    stream_parser.add_argument(
        "--live-tables", action="store_true", help="also update the curated tables"
    )
    add_command("repair", _repair, "warehouse", "repairs")
    add_command("archive", _archive, "warehouse", "before")
    add_command("erase", _erase, "warehouse", "login")
    add_command("compact", _compact, "warehouse")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("playtrail").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.run(args)
