"""Load and inspect a warehouse, or run a ready-made query."""

import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from starloom.errors import ConstraintViolation, InvalidLoad
from starloom.functions.dates import MONTH_NAMES
from starloom.operators.calendar import Calendar
from starloom.operators.joins import IntervalBounds
from starloom.plans.calendar import add_days
from starloom.plans.load import (
    LoadOptions,
    LoadMode,
    compute_control_totals,
    run_incremental_load,
    run_load,
)
from starloom.plans.replay import backfill_dimensions
from starloom.plans.steps import STEPS, run_step
from starloom.queries.catalog import all_queries
from starloom.session import build_session
from starloom.sources.base import Source
from starloom.sources.jdbc import JdbcSource
from starloom.sources.parquet import ParquetSource
from starloom.sources.scratch import new_scratch_path
from starloom.sources.warehouse import Warehouse

# Exit code for a constraint violation. Retrying will not help until the data changes.
EXIT_REJECTED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(args)
    except InvalidLoad as exc:
        parser.error(str(exc))
    except ConstraintViolation as exc:
        violations_path = new_scratch_path(exc.violations.sparkSession, "violations")
        exc.violations.write.parquet(violations_path)
        print(
            f"refused: {exc}\nall violations are in {violations_path}", file=sys.stderr
        )
        return EXIT_REJECTED
    return 0


def _cmd_load(args: Namespace) -> None:
    """Run one load and publish it."""
    spark = build_session()
    source = _create_source(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    options = LoadOptions(
        mode=LoadMode(args.mode),
        bounds=args.bounds and IntervalBounds(args.bounds),
        skip_unchanged=args.skip_unchanged,
        calendar=Calendar(*args.calendar, locale=args.locale),
        cover_calendar=bool(args.calendar),
        extend_calendar=args.extend_calendar,
        reconcile=args.reconcile,
    )
    run_time = _resolve_run_time(spark, args)
    load_fn = run_incremental_load if args.incremental else run_load
    if args.backfill and warehouse.latest().number == 0:
        backfill_dimensions(source, warehouse, None, options)
    release = load_fn(source, warehouse, run_time, options)
    print(f"published release {release.number} with watermark {run_time}")


def _cmd_step(args: Namespace) -> None:
    """Run one step of a load alone and publish its tables."""
    spark = build_session()
    source = _create_source(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    release = run_step(args.name, source, warehouse, _resolve_run_time(spark, args))
    print(f"published release {release.number}")


def _cmd_add_days(args: Namespace) -> None:
    """Add a range of days to the calendar, unless it has one of them."""
    release = add_days(
        Warehouse(build_session(), args.warehouse), args.first_day, args.count
    )
    print(f"published release {release.number}")


def _cmd_status(args: Namespace) -> None:
    """Show the row count and total amount of every table."""
    release = Warehouse(build_session(), args.warehouse).latest()
    print(f"release {release.number}")
    if tables := release.stored_tables():
        compute_control_totals(release, tables).show(len(tables), truncate=False)


def _cmd_unused(args: Namespace) -> None:
    """List the folders that recent releases no longer need."""
    for folder in Warehouse(build_session(), args.warehouse).unused_folders(args.keep):
        print(folder)


def _cmd_query(args: Namespace) -> None:
    """Run a ready-made query on a folder of source tables."""
    result = all_queries()[args.name](build_session(), args.source)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _cmd_list_queries(_: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:32} {query.__doc__.splitlines()[0]}")


def _resolve_run_time(spark: SparkSession, args: Namespace) -> datetime:
    return args.run_time or spark.sql("SELECT localtimestamp()").first()[0]


def _create_source(spark: SparkSession, args: Namespace) -> Source:
    if not args.source.startswith("jdbc:"):
        return ParquetSource(spark, args.source)
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    return JdbcSource(
        spark, args.source, args.jdbc_schema, args.jdbc_connections, options
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    _add_load_arguments(add_command("load", _cmd_load))
    step = add_command("step", _cmd_step)
    step.add_argument("name", choices=STEPS)
    _add_source_arguments(step)
    days = add_command("add-days", _cmd_add_days)
    days.add_argument("warehouse")
    days.add_argument("first_day", type=date.fromisoformat)
    days.add_argument("count", type=int)
    add_command("status", _cmd_status).add_argument("warehouse")
    unused = add_command("unused", _cmd_unused)
    unused.add_argument("warehouse")
    unused.add_argument(
        "--keep", type=int, default=2, help="releases that must stay readable"
    )
    query = add_command("query", _cmd_query)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("source", help="folder of Parquet source tables")
    query.add_argument(
        "--output", help="new folder for the result; otherwise its start is shown"
    )
    add_command("queries", _cmd_list_queries)
    return parser


def _add_source_arguments(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("source", help="folder of Parquet source tables, or a JDBC URL")
    add("warehouse", help="the warehouse's folder, which the first load creates")
    add(
        "--run-time",
        type=datetime.fromisoformat,
        help="default: now, in the session's zone",
    )
    add("--jdbc-schema", help="the database schema that holds the source tables")
    add("--jdbc-connections", type=int, default=8, help="connections per table")
    add(
        "--jdbc-options",
        type=Path,
        help="JSON file of reader options, such as user and password",
    )


def _add_load_arguments(parser: ArgumentParser) -> None:
    defaults, add = LoadOptions(), parser.add_argument
    _add_source_arguments(parser)
    add(
        "--incremental",
        action="store_true",
        help="correct facts and marts without rebuilding",
    )
    add(
        "--mode",
        choices=[mode.value for mode in LoadMode],
        default=defaults.mode.value,
        help="keep a version per change, or overwrite (default: %(default)s)",
    )
    add(
        "--bounds",
        choices=[bounds.value for bounds in IntervalBounds],
        help="whether a version includes the instant of its end (default: as before, or closed)",
    )
    add(
        "--skip-unchanged",
        action="store_true",
        help="open no version for a merely touched row",
    )
    add(
        "--reconcile",
        action="store_true",
        help="also repair what the watermarks have missed",
    )
    add(
        "--backfill",
        action="store_true",
        help="start a new warehouse from the source's snapshots",
    )
    add(
        "--calendar",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        default=(),
        help="days that the calendar must hold; a stored one is extended to them",
    )
    add(
        "--locale",
        choices=sorted(MONTH_NAMES),
        default=defaults.calendar.locale,
        help="the language of a new calendar's names (default: %(default)s)",
    )
    add("--extend-calendar", action="store_true", help="add the days that events need")
