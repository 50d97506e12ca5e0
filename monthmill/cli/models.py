"""Commands that operate on a model file."""

from __future__ import annotations

from argparse import Action, ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from monthmill.cli.options import (
    Command,
    add_command,
    add_warehouse_options,
    print_retained_folders,
    get_warehouse_session,
    get_warehouse,
)
from monthmill.plans.backfill import resume_backfill
from monthmill.plans.build import TableBuild
from monthmill.plans.config import model_builds, read_model_file
from monthmill.plans.incremental import refresh_model, roll_table
from monthmill.plans.log import BuildLog
from monthmill.plans.model import build_model, run_in_dependency_order, validate_model
from monthmill.plans.report import BuildReport
from monthmill.session import start_session
from monthmill.sources.filesystem import resolve_path
from monthmill.tables.cleanup import purge_table
from monthmill.tables.commits import open_table, unused_folders
from monthmill.tables.compaction import compact_partitions
from monthmill.tables.inference import infer_table
from monthmill.tables.table import Table


def check(args: Namespace) -> None:
    """Validate a model file and show its table build order, without writing anything."""
    start_session()
    for level, builds in enumerate(validate_model(_load_builds(args)), start=1):
        print(f"{level}. {', '.join(build.table.full_name for build in builds)}")


def build(args: Namespace) -> None:
    """Build all tables of a model and report every period."""
    builds = _load_builds(args)
    _print_and_log_reports(
        args, build_model(_create_session_with_sources(args), builds, args.parallel)
    )


def refresh(args: Namespace) -> None:
    """Rebuild only the months of a model's tables that depend on newly arrived rows."""
    builds = _load_builds(args)
    _print_and_log_reports(
        args,
        refresh_model(
            _create_session_with_sources(args), builds, args.since, args.parallel
        ),
    )


def roll(args: Namespace) -> None:
    """Build a model's missing monthly partitions, drop the expired ones and keep the rest."""
    builds = _load_builds(args)
    spark = _create_session_with_sources(args)
    _print_and_log_reports(
        args,
        run_in_dependency_order(
            spark, builds, partial(roll_table, spark), args.parallel
        ),
    )


def retry(args: Namespace) -> None:
    """Rebuild a model's monthly partitions whose last logged attempt failed."""
    builds = _load_builds(args)
    spark = _create_session_with_sources(args)
    retry_build = partial(BuildLog.of(get_warehouse(args)).retry, spark)
    _print_and_log_reports(
        args, run_in_dependency_order(spark, builds, retry_build, args.parallel)
    )


def backfill(args: Namespace) -> None:
    """Backfill one table of a model in batches of months; rerun the command to resume."""
    table_build = _load_table_build(args)
    spark = _create_session_with_sources(args)
    _print_and_log_reports(
        args, [resume_backfill(spark, table_build, args.id, args.months_per_step)]
    )


def compact(args: Namespace) -> None:
    """Compact the small files in one table of a model."""
    print_retained_folders(
        compact_partitions(start_session(), _load_table_build(args).table).kept
    )


def purge(args: Namespace) -> None:
    """Remove one table of a model from its storage location and from the catalog."""
    print_retained_folders(
        purge_table(start_session(), _load_table_build(args).table).kept
    )


def unused(args: Namespace) -> None:
    """List the unused folders of a model's tables, with their sizes in bytes."""
    spark = start_session()
    for table_build in _load_builds(args):
        print_retained_folders(unused_folders(spark, table_build.table))


def add_commands(subparsers: Action) -> None:
    """Add this module's commands to the parser."""

    def add_model_command(command: Command) -> ArgumentParser:
        parser = add_command(subparsers, command)
        parser.add_argument("model", help="a model file, TOML or YAML")
        add_warehouse_options(parser)
        parser.add_argument("--reference-date", help="yyyyMM; overrides the model file")
        parser.add_argument("--process-date", help="yyyyMM; overrides the model file")
        return parser

    add_model_command(check)
    model_parsers = {
        cmd: add_model_command(cmd) for cmd in (build, refresh, roll, retry)
    }
    for parser in model_parsers.values():
        parser.add_argument(
            "--parallel", type=int, default=4, help="tables built at a time"
        )
    model_parsers[refresh].add_argument(
        "--since",
        required=True,
        type=datetime.fromisoformat,
        help="when the last build began",
    )
    backfill_parser = add_model_command(backfill)
    backfill_parser.add_argument("table")
    backfill_parser.add_argument(
        "--id", required=True, help="names the backfill; a new id starts over"
    )
    backfill_parser.add_argument("--months-per-step", type=int, default=3)
    for parser in (*model_parsers.values(), backfill_parser):
        parser.add_argument(
            "--source",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "FOLDER"),
            help="first register Parquet files as a table for the SQL to read",
        )
    for command in (compact, purge):
        add_model_command(command).add_argument("table")
    add_model_command(unused)


def _create_session_with_sources(args: Namespace) -> SparkSession:
    spark = get_warehouse_session(args)
    for table_build in _load_builds(args):
        open_table(spark, table_build.table)
    for qualified_name, folder in args.source:
        database, _, name = qualified_name.rpartition(".")
        infer_table(
            spark, Table(database or args.database, name, resolve_path(spark, folder))
        )
    return spark


def _load_builds(args: Namespace) -> list[TableBuild]:
    overrides = {
        "reference_date": args.reference_date,
        "process_date": args.process_date,
    }
    model = read_model_file(args.model) | {
        key: month for key, month in overrides.items() if month
    }
    return model_builds(model, get_warehouse(args))


def _load_table_build(args: Namespace) -> TableBuild:
    builds = {build.table.name: build for build in _load_builds(args)}
    if args.table not in builds:
        raise ValueError(
            f"The model has no table {args.table}, only {', '.join(builds)}"
        )
    return builds[args.table]


def _print_and_log_reports(args: Namespace, reports: Sequence[BuildReport]) -> None:
    """Print every period's outcome, and add it to the warehouse's build log."""
    for report in reports:
        for outcome in report.outcomes:
            details = [outcome.error or f"{outcome.n_rows} rows"]
            details += (f"without {name}" for name in outcome.gaps)
            print(
                outcome.period.id_in(report.table.name),
                outcome.state,
                *details,
                sep="\t",
            )
        print_retained_folders(report.kept)
    BuildLog.of(get_warehouse(args)).record(start_session(), reports)
