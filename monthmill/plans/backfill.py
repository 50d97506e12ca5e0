"""Resumable backfills that skip completed months when restarted."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import batched

from pyspark.sql import SparkSession

from monthmill.plans.build import (
    BUILD_ERRORS,
    TableBuild,
    log_report,
    require_inputs,
    write_periods,
)
from monthmill.plans.incremental import require_monthly_partitions
from monthmill.plans.periods import Period, get_distinct_months
from monthmill.plans.report import SUCCESS, BuildReport, PeriodResult
from monthmill.sources.filesystem import exists, read_text, write_text
from monthmill.tables import commits
from monthmill.tables.catalog import OVERWRITE
from monthmill.tables.partitions import list_partition_folders
from monthmill.tables.record import TableMetadata
from monthmill.tables.table import Table
from monthmill.tables.writers import StagedWrite, Kept, report_unused_folders

MANIFEST_FILE = "_receipt.json"


@dataclass(frozen=True)
class StepManifest:
    """Manifest of a completed step, stored next to its data files once they are fully written."""

    backfill_id: str
    columns: dict[str, str]
    rows_by_month: dict[str, int]
    folder_by_month: dict[str, str]


@dataclass(frozen=True)
class CompletedMonth:
    """A staged or published month. An empty month has no partition directory."""

    columns: Mapping[str, str]
    n_rows: int
    partition_folder: str | None


def resume_backfill(
    spark: SparkSession, build: TableBuild, backfill_id: str, months_per_step: int = 3
) -> BuildReport:
    """Start or resume the backfill ``backfill_id`` in batches of ``months_per_step`` months.

    Months already completed under that id are skipped. The rest are rebuilt in new staging
    directories, so partial output from an interrupted run is never published. The existing table
    stays visible until the end, when all completed months replace it in a single commit. Progress
    is persisted in storage, so resuming does not depend on session or catalog state.
    """
    require_monthly_partitions(build.table)
    build.table.check_types()
    if build.mode != OVERWRITE or len(get_distinct_months(build.periods)) < len(
        build.periods
    ):
        raise ValueError(
            "A resumable backfill needs overwrite mode and one period per month"
        )

    completed = get_completed_months(spark, build.table, backfill_id)
    pending = [period for period in build.periods if period.month not in completed]
    try:
        if pending:
            require_inputs(spark, build, pending)
    except BUILD_ERRORS as error:
        return log_report(BuildReport.failure(build.table, build.periods, error))

    new_results = {
        result.period: result
        for batch in batched(pending, months_per_step)
        for result in _run_step(spark, build, backfill_id, batch)
    }
    completed = get_completed_months(spark, build.table, backfill_id)
    results = [
        new_results.get(period) or PeriodResult(period, completed[period.month].n_rows)
        for period in build.periods
    ]
    report = BuildReport(build.table, results)
    if report.landed and (build.keep_partial or report.state == SUCCESS):
        to_publish = {
            month: completed[month] for month in get_distinct_months(report.landed)
        }
        report = replace(report, kept=_publish(spark, build, backfill_id, to_publish))
    return log_report(report)


def get_completed_months(
    spark: SparkSession, table: Table, backfill_id: str
) -> dict[str, CompletedMonth]:
    """Return the months a backfill has staged or published, excluding any whose files are missing."""
    candidates = []
    if (
        metadata := commits.open_table(spark, table)
    ) and metadata.backfill_id == backfill_id:
        published = list_partition_folders(spark, table.location, table.partition_by)
        partition_dirs = {month: path for (month,), path in published.items()}
        candidates.append((metadata.table.columns, metadata.backfilled, partition_dirs))
    for staging_dir in commits.list_drafts(spark, table):
        if (
            manifest := _read_manifest(spark, staging_dir)
        ) and manifest.backfill_id == backfill_id:
            paths = {
                month: f"{staging_dir}/{path}"
                for month, path in manifest.folder_by_month.items()
            }
            partition_dirs = {
                month: path for month, path in paths.items() if exists(spark, path)
            }
            candidates.append(
                (manifest.columns, manifest.rows_by_month, partition_dirs)
            )
    return {
        month: CompletedMonth(columns, n_rows, partition_dirs.get(month))
        for columns, rows_by_month, partition_dirs in candidates
        for month, n_rows in rows_by_month.items()
        if n_rows == 0 or month in partition_dirs
    }


def _read_manifest(spark: SparkSession, staging_dir: str) -> StepManifest | None:
    """Read a step's manifest, or return None if an interrupted run left it missing or truncated."""
    try:
        return StepManifest(
            **json.loads(read_text(spark, f"{staging_dir}/{MANIFEST_FILE}") or "")
        )
    except json.JSONDecodeError:
        return None


def _run_step(
    spark: SparkSession, build: TableBuild, backfill_id: str, periods: Sequence[Period]
) -> list[PeriodResult]:
    """Write a batch of months to a staging directory that is retained even if the run later fails."""
    staged = StagedWrite(spark, build.table)
    results = write_periods(staged, build, periods)
    rows_by_month = {r.period.month: r.n_rows for r in results if r.state == SUCCESS}
    partition_dirs = {
        month: path.removeprefix(f"{staged.folder}/")
        for (month,), path in staged.written
    }
    if not partition_dirs.keys() <= rows_by_month.keys() or len(partition_dirs) < len(
        staged.written
    ):
        error = f"Rows fall outside their own month, among {list(partition_dirs)}"
        return [PeriodResult(period, error=error) for period in periods]
    manifest = StepManifest(
        backfill_id, dict(staged.table.columns), rows_by_month, partition_dirs
    )
    write_text(spark, f"{staged.folder}/{MANIFEST_FILE}", json.dumps(asdict(manifest)))
    return results


def _publish(
    spark: SparkSession,
    build: TableBuild,
    backfill_id: str,
    months: Mapping[str, CompletedMonth],
) -> Kept:
    """Overwrite the table with the completed months, then clean up its staging directories."""
    table = replace(build.table, columns=months[max(months)].columns)
    partition_dirs = {
        (month,): info.partition_folder for month, info in months.items() if info.n_rows
    }
    unregistered = () if build.listed is None else partition_dirs.keys() - build.listed
    row_counts = {month: info.n_rows for month, info in months.items()}
    metadata = TableMetadata(table, list(months), unregistered, backfill_id, row_counts)
    desired = set(partition_dirs.values())
    existing = set(commits.contents(spark, table))
    staging_dir = commits.make_draft(spark, table)
    commits.commit(
        spark,
        metadata,
        staging_dir,
        desired - existing,
        existing - desired,
        lambda: metadata.register(spark),
    )
    for staging_dir in commits.list_drafts(spark, table):
        commits.discard_draft(spark, table, staging_dir)
    return report_unused_folders(spark, table)
