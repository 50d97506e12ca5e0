"""Incremental refreshes of tables partitioned by month."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from monthmill.functions.calendar import add_months, months_ending
from monthmill.functions.months import MONTH, month_key
from monthmill.plans.build import TableBuild, run_build
from monthmill.plans.inputs import find_months_with_data
from monthmill.plans.model import run_in_dependency_order
from monthmill.plans.periods import get_distinct_months
from monthmill.plans.queries import Query
from monthmill.plans.report import BuildReport
from monthmill.tables.commits import is_built, open_table
from monthmill.tables.partitions import (
    Partition,
    list_partition_folders,
    collect_partitions,
)
from monthmill.tables.table import Table
from monthmill.tables.writers import StagedWrite, Kept, drop_partitions


def rebuild_periods(
    spark: SparkSession,
    build: TableBuild,
    months: Collection[str],
    upstream: Iterable[BuildReport] = (),
    expired: Collection[Partition] = (),
) -> BuildReport:
    """Overwrite the build's periods that fall in ``months`` and drop ``expired`` partitions.

    A rebuilt month with no rows is also dropped. The update is all-or-nothing, and files for
    other months are never modified.
    """
    require_monthly_partitions(build.table)
    periods = [period for period in build.periods if period.month in months]
    if not periods:
        retained_dirs = drop_partitions(spark, build.table, expired) if expired else {}
        return BuildReport(build.table, [], kept=retained_dirs)

    def publish(staged: StagedWrite, built_months: list[str]) -> Kept:
        target_partitions = {(month,) for month in built_months}
        if unexpected := staged.partitions() - target_partitions:
            raise ValueError(
                f"Rows fall in other months: {[month for (month,) in unexpected]}"
            )
        return staged.publish_partitions(built_months, target_partitions.union(expired))

    return run_build(
        spark, replace(build, periods=periods, keep_partial=False), upstream, publish
    )


def rebuild_months(
    spark: SparkSession, table: Table, query: Query, months: list[str]
) -> None:
    """Overwrite only the given months from ``query``, raising ``BuildFailed`` on failure."""
    if months:
        rebuild_periods(
            spark, TableBuild(table, query, months), months
        ).raise_on_failure()


def refresh_late_months(
    table: Table, query: Query, late_df: DataFrame, moment: str
) -> list[str]:
    """Rebuild and return the months with late-arriving rows, by event time column ``moment``."""
    affected_partitions = collect_partitions(
        late_df.select(month_key(moment).alias(MONTH)), [MONTH]
    )
    months = sorted(month for (month,) in affected_partitions if month)
    rebuild_months(late_df.sparkSession, table, query, months)
    return months


def refresh_model(
    spark: SparkSession,
    builds: Sequence[TableBuild],
    since: datetime,
    max_parallel: int = 4,
) -> list[BuildReport]:
    """Propagate source rows that arrived at or after ``since`` through all tables of a model.

    A month is stale if one of the table's ``arrivals`` sources has new rows for it, or if it reads
    a stale upstream month. Only stale months are rebuilt, provided the upstream builds succeeded.
    A table that was never built gets a full build. Each report lists the rebuilt periods.
    """

    def refresh(build: TableBuild, upstream: list[BuildReport]) -> BuildReport:
        months = get_distinct_months(build.periods)
        stale = (
            _find_late_months(spark, build, since)
            if is_built(spark, build.table)
            else set(months)
        )
        for report in upstream:
            changed = get_distinct_months(result.period for result in report.outcomes)
            offsets = build.reads_months.get(report.table.name, [0])
            stale |= {
                m for m in months if any(add_months(m, n) in changed for n in offsets)
            }
        return rebuild_periods(spark, build, stale, upstream)

    for build in builds:
        require_monthly_partitions(build.table)
    return run_in_dependency_order(spark, builds, refresh, max_parallel)


def _find_late_months(
    spark: SparkSession, build: TableBuild, since: datetime
) -> set[str]:
    cutoff = lit(since.isoformat()).cast("timestamp_ntz")
    late_sources = {
        name: (build.source(spark, name).filter(col(arrival_col) >= cutoff), month_col)
        for name, (month_col, arrival_col) in build.arrivals.items()
    }
    return (
        find_months_with_data(late_sources, get_distinct_months(build.periods))
        if late_sources
        else set()
    )


def roll_table(
    spark: SparkSession, build: TableBuild, upstream: Iterable[BuildReport] = ()
) -> BuildReport:
    """Sync a table to the build's months by building new months and dropping expired ones.

    Previously built months are left unchanged, even if they were empty.
    """
    require_monthly_partitions(build.table)
    metadata = open_table(spark, build.table)
    window = get_distinct_months(build.periods)
    existing = set(list_partition_folders(spark, build.table.location, [MONTH]))
    existing.update((month,) for month in (metadata.built_months if metadata else ()))
    new_months = [month for month in window if (month,) not in existing]
    return rebuild_periods(
        spark, build, new_months, upstream, existing - {(month,) for month in window}
    )


def roll_window(
    spark: SparkSession,
    table: Table,
    query: Query,
    last_month: int | str,
    n_months: int,
) -> BuildReport:
    """Sync a table to a rolling window of ``n_months`` ending in ``last_month``; raise on failure."""
    report = roll_table(
        spark, TableBuild(table, query, months_ending(last_month, n_months))
    )
    report.raise_on_failure()
    return report


def require_monthly_partitions(table: Table) -> None:
    """Raise ``ValueError`` unless the table is partitioned by month only."""
    if tuple(table.partition_by) != (MONTH,):
        raise ValueError(f"{table.name} must be partitioned by {MONTH} alone")
