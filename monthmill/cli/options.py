"""Options and helpers shared by the CLI commands."""

from __future__ import annotations

from argparse import Action, ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from monthmill.session import start_session
from monthmill.tables.recovery import recover_tables
from monthmill.tables.warehouse import Warehouse
from monthmill.tables.writers import Kept

type Command = Callable[[Namespace], None]


def add_command(subparsers: Action, command: Command) -> ArgumentParser:
    """Register a subcommand named after its function, using the docstring as help text."""
    name = command.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=command.__doc__, description=command.__doc__
    )
    parser.set_defaults(command=command)
    return parser


def add_warehouse_options(parser: ArgumentParser, required: bool = True) -> None:
    """Add ``--database`` and ``--location``."""
    parser.add_argument(
        "--database", required=required, help="where tables are registered"
    )
    parser.add_argument(
        "--location", required=required, help="the root folder of their files"
    )


def get_warehouse(args: Namespace) -> Warehouse:
    """Return the warehouse specified by ``--database`` and ``--location``."""
    if not (args.database and args.location):
        raise ValueError("Both --database and --location are needed")
    return Warehouse(args.database, args.location)


def get_warehouse_session(args: Namespace) -> SparkSession:
    """Return a session with all tables built in the warehouse registered in its catalog."""
    spark = start_session()
    recover_tables(spark, get_warehouse(args), finish_commits=False)
    return spark


def print_retained_folders(retained_folders: Kept) -> None:
    """Print the path and size of each unused folder that remains in storage."""
    for folder, n_bytes in retained_folders.items():
        print(folder, "unused", f"{n_bytes} bytes", sep="\t")
