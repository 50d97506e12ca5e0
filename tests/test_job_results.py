"""Tests that every job with an exact result matches its SQL definition."""

from datetime import datetime

import pytest

from monthmill import jobs
from monthmill.jobs.base_tables.outlook import refresh_outlook_model
from monthmill.jobs.dates import DEFAULT_RUN, MonthlyRun
from monthmill.jobs.definitions import defining_sql
from monthmill.jobs.raw import RawTables
from monthmill.jobs.upkeep.snapshots import merge_snapshots
from tests.awkward_tables import write_tables
from tests.compare import (
    assert_matches_sql,
    list_data_files,
    list_month_files,
    collect_sorted_rows,
)

ALL_JOBS = [getattr(jobs, name) for name in jobs.__all__]
IGNORED_COLUMNS = {
    jobs.backfill_dues: ["error"],
    jobs.backfill_dues_with_retry: ["n_bytes", "finished_at", "error_text"],
    jobs.compare_compressions: ["n_bytes"],
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", list(filter(defining_sql, ALL_JOBS)))
def test_job_matches_sql_definition(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = job(spark, data_dir)
    assert_matches_sql(
        result_df, data_dir, defining_sql(job), IGNORED_COLUMNS.get(job, ())
    )


def test_reference_month_shifts_build_window(spark, awkward_dir, warehouse):
    population_df = jobs.build_population(
        spark, awkward_dir, warehouse, MonthlyRun(202404)
    )
    assert {row.anomes for row in population_df.collect()} == {
        "202402",
        "202403",
        "202404",
    }


def test_population_is_unchanged_when_legacy_month_is_missing(
    spark, awkward_dir, warehouse
):
    rows_before = collect_sorted_rows(
        jobs.build_population(spark, awkward_dir, warehouse)
    )
    assert jobs.build_population(
        spark, awkward_dir, warehouse, MonthlyRun(202409)
    ).isEmpty()
    assert collect_sorted_rows(warehouse.table("publico").read(spark)) == rows_before


def test_csv_export_is_rerunnable_and_does_not_modify_catalog(
    spark, awkward_dir, warehouse
):
    database_count = spark.sql("SHOW DATABASES").count()
    for target_warehouse in (None, warehouse, warehouse):
        assert (
            jobs.export_contracts_as_csv(spark, awkward_dir, target_warehouse).count()
            == 70
        )
    assert spark.sql("SHOW DATABASES").count() == database_count
    assert spark.catalog.listTables(warehouse.database) == []


def make_snapshot_row(row_id, month, days=0, loaded_at=datetime(2025, 1, 1)):
    return row_id, 1, 1, month, None, days, None, None, None, loaded_at


def payment(payment_id, paid_at, posted_at):
    return payment_id, 1, None, paid_at, posted_at, None, None, None


def test_empty_string_month_key_round_trips(spark, warehouse, tmp_path):
    data_dir = write_tables(tmp_path, publico_layout9=[make_snapshot_row(1, "")])
    for stored_df in (
        jobs.build_product_mix(spark, data_dir),
        jobs.migrate_legacy_layout(spark, data_dir),
        merge_snapshots(RawTables(spark, data_dir)["publico_layout9"], warehouse),
    ):
        assert collect_sorted_rows(stored_df.select("anomes")) == [("",)]


def test_monthly_jobs_are_rerunnable_and_write_only_affected_partitions(
    spark, warehouse, tmp_path
):
    november, december, january = (
        datetime(*ym, 9) for ym in ((2024, 11), (2024, 12), (2025, 1))
    )
    payments = [payment(1, november, november), payment(2, december, january)]
    data_dir = write_tables(tmp_path, payments=payments)
    for month in (202411, 202412, 202412):
        appended_df = jobs.append_payment_month(
            spark, data_dir, warehouse, MonthlyRun(month)
        )
    assert collect_sorted_rows(appended_df.select("payment_id", "anomes")) == [
        (1, "202411"),
        (2, "202412"),
    ]

    jobs.refresh_late_payments(spark, data_dir, warehouse)
    november_files = list_month_files(warehouse.table("contract_payments"), 202411)
    refreshed_df = jobs.refresh_late_payments(spark, data_dir, warehouse)
    assert collect_sorted_rows(refreshed_df.select("build_no", "anomes")) == [
        (1, "202411"),
        (2, "202412"),
    ]
    assert november_files.items() < list_data_files(warehouse.root).items()


def test_late_snapshot_refreshes_lookahead_for_previous_three_months(
    spark, warehouse, tmp_path_factory
):
    since = datetime(2025, 2, 1)
    rows = [make_snapshot_row(n, f"20240{n}") for n in range(2, 8)]
    for late_rows in ([], [make_snapshot_row(9, "202406", days=40, loaded_at=since)]):
        data_dir = write_tables(
            tmp_path_factory.mktemp("raw"), publico_layout9=rows + late_rows
        )
        base_df = refresh_outlook_model(
            RawTables(spark, data_dir), warehouse, DEFAULT_RUN, since
        )
    assert collect_sorted_rows(
        base_df.select("anomes", "days_past_due", "worst_days_ahead", "build_no")
    ) == [
        ("202402", 0, 0, 1),
        *((month, 0, 40, 2) for month in ("202403", "202404", "202405")),
        ("202406", 40, 0, 2),
        ("202407", 0, None, 1),
    ]


def test_retried_backfill_logs_sizes_timestamps_and_errors(spark, awkward_dir):
    attempts = jobs.backfill_dues_with_retry(spark, awkward_dir).collect()
    first_run, retry_run = (
        [row for row in attempts if row.run_id == run_id] for run_id in (1, 2)
    )
    assert max(row.finished_at for row in first_run) < min(
        row.finished_at for row in retry_run
    )
    for row in attempts:
        assert bool(row.n_bytes) == bool(row.n_rows)
        assert bool(row.error_text) == (row.state == "fail")


def test_dues_backfill_reports_errors_for_failed_months(spark, awkward_dir):
    errors = dict(
        collect_sorted_rows(
            jobs.backfill_dues(spark, awkward_dir).select("period_id", "error")
        )
    )
    failed_periods = {period_id for period_id, error in errors.items() if error}
    assert failed_periods == {"dues/anomes=202406", "dues/anomes=202412"}
    assert all(
        "next_due is not a date" in errors[period_id] for period_id in failed_periods
    )
