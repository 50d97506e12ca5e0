"""Tests for stopping and resuming a backfill."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import explode, lit

from monthmill import OnePass, SqlTemplate, TableBuild, resume_backfill
from monthmill.plans import backfill
from monthmill.tables.catalog import unregister_table
from monthmill.tables.writers import drop_partitions
from tests.compare import list_data_files, collect_sorted_rows

MONTHS = ["202410", "202411", "202412", "202501"]


def make_build_with_run_no(spark, table, run_no, failing=(), months=MONTHS):
    """Return a build that writes one row tagged with `run_no` for each month except November."""

    def generate_rows(requested_months):
        if set(requested_months) & set(failing):
            raise ValueError("no good")
        months_df = spark.range(1).select(
            explode(lit(requested_months)).alias("anomes")
        )
        return months_df.filter("anomes != '202411'").withColumn("run_no", lit(run_no))

    return TableBuild(table, OnePass(generate_rows), months)


def test_resuming_completed_backfill_only_reregisters_table(spark, warehouse):
    table = warehouse.table("t")
    resume_backfill(spark, make_build_with_run_no(spark, table, 1), "b")
    rows = collect_sorted_rows(table.read(spark))
    files = list_data_files(table.location)
    unregister_table(spark, table.full_name)
    assert (
        resume_backfill(
            spark, make_build_with_run_no(spark, table, 2, failing=MONTHS), "b"
        ).state
        == "success"
    )
    assert (
        collect_sorted_rows(table.read(spark)),
        list_data_files(table.location),
    ) == (rows, files)


def test_failed_months_are_retried(spark, warehouse):
    table = warehouse.table("t")
    assert (
        resume_backfill(
            spark, make_build_with_run_no(spark, table, 1, failing=["202412"]), "b"
        ).state
        == "fail"
    )
    assert (
        resume_backfill(spark, make_build_with_run_no(spark, table, 2), "b").state
        == "success"
    )
    assert collect_sorted_rows(table.read(spark)) == [
        (1, "202410"),
        (1, "202501"),
        (2, "202412"),
    ]


def test_completed_month_with_missing_files_is_rebuilt(spark, warehouse):
    table = warehouse.table("t")
    resume_backfill(spark, make_build_with_run_no(spark, table, 1), "b")
    drop_partitions(spark, table, [("202410",)])
    resume_backfill(spark, make_build_with_run_no(spark, table, 2), "b")
    assert collect_sorted_rows(table.read(spark)) == [
        (1, "202412"),
        (1, "202501"),
        (2, "202410"),
    ]


def test_all_or_nothing_table_is_not_published_when_a_month_fails(spark, warehouse):
    table = warehouse.table("t")
    build = replace(
        make_build_with_run_no(spark, table, 1, failing=["202501"]), keep_partial=False
    )
    assert resume_backfill(spark, build, "b").state == "fail"
    assert not table.exists(spark)


def test_new_backfill_id_rebuilds_from_scratch(spark, warehouse):
    table = warehouse.table("t")
    resume_backfill(spark, make_build_with_run_no(spark, table, 1), "first")
    resume_backfill(
        spark, make_build_with_run_no(spark, table, 2, months=MONTHS[-1:]), "second"
    )
    assert collect_sorted_rows(table.read(spark)) == [(2, "202501")]


def test_step_fails_on_rows_outside_requested_month(spark, warehouse):
    query = SqlTemplate("SELECT 1 AS id, '199901' AS anomes")
    report = resume_backfill(
        spark, TableBuild(warehouse.table("t"), query, MONTHS[:1]), "b"
    )
    assert "199901" in report.outcomes[0].error


def test_resume_requires_monthly_partitions_and_overwrite_mode(spark, warehouse):
    with pytest.raises(ValueError):
        resume_backfill(
            spark,
            make_build_with_run_no(spark, warehouse.table("t", partition_by=()), 1),
            "b",
        )
    with pytest.raises(ValueError):
        resume_backfill(
            spark,
            replace(
                make_build_with_run_no(spark, warehouse.table("t"), 1), mode="append"
            ),
            "b",
        )
