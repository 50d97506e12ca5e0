"""Tests for single-table builds: write modes, schemas, input checks and failure handling."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, format_string, when

from monthmill import BuildFailed, OnePass, SqlTemplate, TableBuild, build_table
from monthmill.functions.months import in_months, month_key
from monthmill.plans.build import build_and_read
from monthmill.plans.queries import ERROR_COLUMN
from monthmill.plans.report import audit_row_counts, reports_to_df
from monthmill.tables.catalog import MODES, list_partitions
from monthmill.tables.cleanup import purge_table
from tests.compare import list_data_files, list_stored_months, collect_sorted_rows

COLUMNS = {"id": "bigint", "amount": "int", "anomes": "string"}
SALES_SQL = """
SELECT :anomes AS anomes, CAST(amount AS INT) AS amount, id
FROM sales
WHERE sold_at >= :period_start AND sold_at < :period_end
"""
NOVEMBER = [(1, 10, "202411"), (2, 20, "202411")]
DECEMBER = [(3, 30, "202412")]
JANUARY = [(4, 40, "202501"), (5, None, "202501")]
ROWS_BY_MONTH = {202410: [], 202411: NOVEMBER, 202412: DECEMBER, 202501: JANUARY}


@pytest.fixture
def build(warehouse, sales):
    table = warehouse.table("t", columns=COLUMNS)
    return TableBuild(
        table, SqlTemplate(SALES_SQL, warehouse.database), [202411, 202412]
    )


def outcomes(report):
    return [(outcome.state, outcome.n_rows) for outcome in report.outcomes]


def test_columns_are_reordered_and_cast_to_declared_schema(spark, build):
    report = build_table(spark, replace(build, periods=[202411, 202301, 202412]))
    assert report.state == "success"
    assert outcomes(report) == [("success", 2), ("success", 0), ("success", 1)]
    assert build.table.read(spark).dtypes == list(COLUMNS.items())
    assert collect_sorted_rows(build.table.read(spark)) == NOVEMBER + DECEMBER


def test_overwrite_replaces_entire_table_and_is_idempotent(spark, build):
    build_table(spark, build)
    for _ in range(2):
        rebuilt_df = build_and_read(spark, replace(build, periods=[202412, 202501]))
        assert collect_sorted_rows(rebuilt_df) == DECEMBER + JANUARY
        assert list_partitions(spark, build.table.full_name) == {
            ("202412",),
            ("202501",),
        }
        assert list_stored_months(build.table) == {"202412", "202501"}
        assert len(list_data_files(build.table.location)) == 2


@settings(
    max_examples=8,
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(MODES),
            st.sets(st.sampled_from(list(ROWS_BY_MONTH)), min_size=1),
        ),
        min_size=1,
        max_size=3,
    )
)
def test_build_sequence_matches_union_of_individual_periods(spark, build, runs):
    purge_table(spark, build.table)
    expected = []
    for mode, months in runs:
        build_table(spark, replace(build, mode=mode, periods=months))
        retained_rows = expected if mode == "append" else []
        expected = retained_rows + [
            row for month in months for row in ROWS_BY_MONTH[month]
        ]
    assert Counter(collect_sorted_rows(build.table.read(spark))) == Counter(expected)


def test_rebuild_with_empty_result_truncates_table(spark, build):
    build_table(spark, build)
    empty_query = replace(build.query, text=f"{SALES_SQL} AND false")
    assert build_and_read(spark, replace(build, query=empty_query)).isEmpty()
    assert list_data_files(build.table.location) == {}


def test_table_can_be_rebuilt_from_itself(spark, build):
    build_table(spark, build)
    self_referencing_query = replace(
        build.query, text="SELECT * FROM t WHERE anomes = :anomes AND id > 1"
    )
    assert (
        collect_sorted_rows(
            build_and_read(spark, replace(build, query=self_referencing_query))
        )
        == NOVEMBER[1:] + DECEMBER
    )


def test_append_creates_table_and_preserves_existing_files(spark, build):
    build_table(spark, replace(build, mode="append"))
    files_before = list_data_files(build.table.location)
    report = build_table(spark, replace(build, mode="append", periods=[202412, 202501]))
    assert outcomes(report) == [("success", 1), ("success", 2)]
    assert (
        collect_sorted_rows(build.table.read(spark))
        == NOVEMBER + DECEMBER * 2 + JANUARY
    )
    assert files_before.items() < list_data_files(build.table.location).items()


@pytest.mark.parametrize(
    "change", [{"columns": COLUMNS | {"id": "int"}}, {"partition_by": ()}]
)
def test_append_rejects_schema_or_partitioning_mismatch(spark, build, change):
    build_table(spark, build)
    report = build_table(
        spark, replace(build, table=replace(build.table, **change), mode="append")
    )
    assert report.state == "fail"
    assert collect_sorted_rows(build.table.read(spark)) == NOVEMBER + DECEMBER


@pytest.mark.parametrize("partition_by", [("anomes",), ()])
@pytest.mark.parametrize("mode", ["overwrite", "append"])
def test_other_periods_are_written_exactly_once_when_one_fails(
    spark, build, mode, partition_by
):
    table = replace(build.table, partition_by=partition_by)
    report = build_table(
        spark, TableBuild(table, build.query, [202411, 202502, 202501], mode)
    )
    assert outcomes(report) == [("success", 2), ("fail", None), ("success", 2)]
    assert report.state == "fail" and "n/a" in report.outcomes[1].error
    assert collect_sorted_rows(table.read(spark)) == NOVEMBER + JANUARY
    assert collect_sorted_rows(
        audit_row_counts(spark, [report])
    ) == collect_sorted_rows(reports_to_df(spark, [report]))
    with pytest.raises(BuildFailed, match="t/anomes=202502"):
        report.raise_on_failure()


def test_invalid_rows_in_multiple_months_require_only_two_passes(spark, build, sales):
    months_per_pass = []

    def validate_sales(months):
        months_per_pass.append(months)
        error_message = when(
            col("amount").try_cast("int").isNull(), format_string("sale %d", "id")
        )
        return (
            sales.filter(in_months("sold_at", months))
            .withColumn("anomes", month_key("sold_at"))
            .select(*COLUMNS, error_message.alias(ERROR_COLUMN))
        )

    months = ["202411", "202502", "202412", "202501"]
    report = build_table(
        spark, TableBuild(build.table, OnePass(validate_sales), months)
    )
    assert outcomes(report) == [
        ("success", 2),
        ("fail", None),
        ("success", 1),
        ("fail", None),
    ]
    assert [outcome.error for outcome in report.outcomes] == [
        None,
        "sale 6",
        None,
        "sale 5",
    ]
    assert months_per_pass == [sorted(months), ["202411", "202412"]]
    assert collect_sorted_rows(build.table.read(spark)) == NOVEMBER + DECEMBER


def test_existing_table_is_preserved_when_partition_registration_fails(
    spark, build, monkeypatch
):
    def raise_catalog_error(*_):
        raise ValueError("the catalog is down")

    build_table(spark, build)
    monkeypatch.setattr("monthmill.tables.catalog._add_partitions", raise_catalog_error)
    assert build_table(spark, replace(build, periods=[202501])).state == "fail"
    assert collect_sorted_rows(build.table.read(spark)) == NOVEMBER + DECEMBER
    assert {t.name for t in spark.catalog.listTables(build.table.database)} == {
        "sales",
        "t",
    }


def test_schema_is_inferred_when_not_declared(spark, build):
    table = replace(build.table, columns={}, comments={"anomes": "The month"})
    result_df = build_and_read(spark, replace(build, table=table))
    assert result_df.dtypes == [("amount", "int"), ("id", "int"), ("anomes", "string")]
    assert spark.catalog.listColumns(table.full_name)[-1].description == "The month"


def test_unpartitioned_table_stores_all_periods_in_one_directory(spark, build):
    table = replace(build.table, partition_by=())
    assert (
        collect_sorted_rows(build_and_read(spark, replace(build, table=table)))
        == NOVEMBER + DECEMBER
    )
    assert len({Path(path).parent for path in list_data_files(table.location)}) == 1


def test_periods_may_share_a_partition(spark, build):
    query = replace(build.query, text=f"{SALES_SQL} AND customer = :customer")
    periods = [{"anomes": 202411, "customer": customer} for customer in (1, 2)]
    assert (
        collect_sorted_rows(
            build_and_read(spark, replace(build, query=query, periods=periods))
        )
        == NOVEMBER
    )


def test_long_period_list_is_written_in_batches(spark, build):
    query = replace(build.query, text=f"{SALES_SQL} AND id = :id")
    periods = [{"anomes": 202411, "id": sale_id} for sale_id in (1, *range(10, 22), 2)]
    report = build_table(spark, replace(build, query=query, periods=periods))
    assert [outcome.n_rows for outcome in report.outcomes] == [1, *[0] * 12, 1]
    assert collect_sorted_rows(build.table.read(spark)) == NOVEMBER
    assert len(list_data_files(build.table.location)) == 2


def test_outcomes_report_bytes_written_and_missing_optional_inputs(spark, build):
    optional_input_build = replace(
        build, periods=[202410, 202412], optional_inputs={"sales": "sold_at"}
    )
    october, december = build_table(spark, optional_input_build).outcomes
    [data_file] = map(Path, list_data_files(build.table.location))
    assert (october.state, october.n_bytes, october.gaps) == ("success", 0, ("sales",))
    assert (december.n_bytes, december.gaps) == (data_file.stat().st_size, ())


def test_invalid_mode_or_column_type_raises_before_writing(spark, build):
    with pytest.raises(ValueError, match="upsert"):
        replace(build, mode="upsert")
    table = replace(build.table, columns=COLUMNS | {"id": "number"})
    with pytest.raises(ValueError, match="number"):
        build_table(spark, replace(build, table=table))
    assert not Path(table.location).exists()
