"""Commands that run the lender's jobs."""

from __future__ import annotations

import inspect
from argparse import Action, Namespace

from monthmill import jobs
from monthmill.cli.options import add_command, add_warehouse_options, get_warehouse
from monthmill.jobs.bureau.scores import load_score_files
from monthmill.jobs.dates import DEFAULT_RUN, MonthlyRun
from monthmill.jobs.raw import RawTables
from monthmill.jobs.streams.feeds import N_BUCKETS, stream_raw_table
from monthmill.session import start_session
from monthmill.tables.writers import replace_table


def list_jobs(_: Namespace) -> None:
    """List the lender's jobs."""
    for name in jobs.__all__:
        print(f"{name}\n    {inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")


def run(args: Namespace) -> None:
    """Run one of the lender's jobs and show its first rows."""
    warehouse = (
        get_warehouse(args) if args.database or args.location or args.save_as else None
    )
    job = getattr(jobs, args.job)
    options = {"warehouse": warehouse, "run": MonthlyRun(args.reference_date)}
    kwargs = {
        name: options[name]
        for name in options.keys() & inspect.signature(job).parameters
    }
    result_df = job(start_session(), args.data, **kwargs)
    if args.save_as:
        result_df = replace_table(
            warehouse.table(args.save_as, partition_by=()), result_df
        )
    result_df.show(truncate=60)


def follow(args: Namespace) -> None:
    """Stream the files added to a raw table since the last run into its warehouse table."""
    raw = RawTables(start_session(), args.data)
    stream_raw_table(raw, args.source, get_warehouse(args), args.buckets)


def load_scores(args: Namespace) -> None:
    """Load a folder of credit bureau score files, quarantining invalid records."""
    spark = start_session()
    load_result = load_score_files(spark, args.folder, args.format, get_warehouse(args))
    for table in (load_result.scores, load_result.quarantine):
        print(table.full_name, f"{table.read(spark).count()} rows", sep="\t")


def add_commands(subparsers: Action) -> None:
    """Add this module's commands to the parser."""
    add_command(subparsers, list_jobs)

    parser = add_command(subparsers, run)
    parser.add_argument(
        "job", choices=jobs.__all__, metavar="JOB", help="see list-jobs"
    )
    parser.add_argument("--data", required=True, help="the folder of the raw tables")
    add_warehouse_options(parser, required=False)
    parser.add_argument(
        "--reference-date", default=DEFAULT_RUN.reference, help="yyyyMM"
    )
    parser.add_argument(
        "--save-as", metavar="TABLE", help="also store the whole result"
    )

    parser = add_command(subparsers, follow)
    parser.add_argument(
        "source", help="web_events, payments, publico_layout9 or build_log"
    )
    parser.add_argument(
        "--buckets", type=int, default=N_BUCKETS, help="of a table without months"
    )
    parser.add_argument("--data", required=True, help="the folder of the raw tables")
    add_warehouse_options(parser)

    parser = add_command(subparsers, load_scores)
    parser.add_argument("folder")
    parser.add_argument("--format", required=True, help="csv or json")
    add_warehouse_options(parser)
