"""Commands that register existing files in the catalog or export table data to files."""

from __future__ import annotations

from argparse import Action, Namespace

from monthmill.cli.options import (
    add_command,
    add_warehouse_options,
    get_warehouse_session,
    get_warehouse,
)
from monthmill.plans.queries import run_sql
from monthmill.session import start_session
from monthmill.sources import files
from monthmill.sources.formats import Storage
from monthmill.tables import catalog
from monthmill.tables.inference import infer_table
from monthmill.tables.recovery import recover_tables
from monthmill.tables.table import Table


def infer(args: Namespace) -> None:
    """Register a folder of Parquet files as a table, inferring its schema and partitions."""
    database, _, name = args.table.rpartition(".")
    inferred = infer_table(start_session(), Table(database, name, args.folder))
    for column, data_type in (inferred.columns | inferred.partition_types).items():
        print(column, data_type, sep="\t")


def repair(args: Namespace) -> None:
    """Register all partition folders that were added under a table."""
    print(
        f"{len(catalog.repair_partitions(start_session(), args.table))} new partitions"
    )


def add_partitions(args: Namespace) -> None:
    """Register only the given partitions of a table."""
    specs = [
        dict(segment.split("=", 1) for segment in path.split("/"))
        for path in args.partitions
    ]
    catalog.add_partitions(start_session(), args.table, specs)


def recover(args: Namespace) -> None:
    """Register all tables built under a root folder, using only the files in storage."""
    for table in recover_tables(start_session(), get_warehouse(args)):
        print(table.full_name, table.location, sep="\t")


def export(args: Namespace) -> None:
    """Export the result of a SELECT over a warehouse's tables to a new folder."""
    storage = Storage(
        args.format, None if args.compression == "none" else args.compression
    )
    result_df = run_sql(get_warehouse_session(args), args.sql, args.database)
    files.export(result_df, args.folder, storage, args.partition_by)


def add_commands(subparsers: Action) -> None:
    """Add this module's commands to the parser."""
    parsers = {
        cmd: add_command(subparsers, cmd) for cmd in (infer, repair, add_partitions)
    }
    for parser in parsers.values():
        parser.add_argument("table", help="database.table")
    parsers[infer].add_argument("folder")
    parsers[add_partitions].add_argument(
        "partitions", nargs="+", help="such as anomes=202501"
    )

    add_warehouse_options(add_command(subparsers, recover))
    export_parser = add_command(subparsers, export)
    export_parser.add_argument("sql")
    export_parser.add_argument("folder")
    add_warehouse_options(export_parser)
    export_parser.add_argument(
        "--format", default="parquet", help="parquet, csv or json"
    )
    export_parser.add_argument(
        "--compression", default="snappy", help="snappy, gzip, bzip2 or none"
    )
    export_parser.add_argument(
        "--partition-by", nargs="*", default=[], metavar="COLUMN"
    )
