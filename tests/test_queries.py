"""Test period parsing and SQL template parameter binding."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from monthmill import OnePassSql, RunDates, SqlTemplate
from monthmill.plans.periods import Period, parse_periods
from monthmill.plans.queries import run_sql, select_periods
from tests.compare import collect_sorted_rows


def test_period_accepts_int_string_or_mapping():
    assert Period.of(202501) == Period.of("202501") == Period.of({"anomes": 202501})
    assert (
        Period.of({"anomes": 202501, "kind": "a"}).id_in("t")
        == "t/anomes=202501/kind=a"
    )


@pytest.mark.parametrize(
    "periods",
    [
        [],
        [{}],
        [202413],
        [202501, "202501"],
        [{"a": 1, "b": 2}, {"b": 2, "a": 1}],
        "202501",
    ],
)
def test_invalid_period_lists_are_rejected(periods):
    with pytest.raises(ValueError):
        parse_periods(periods)


def test_empty_query_is_rejected():
    with pytest.raises(ValueError):
        SqlTemplate(" \n")


def test_run_sql_uses_given_database_and_preserves_current_database(
    spark, warehouse, sales
):
    for database in (warehouse.database, f"spark_catalog.{warehouse.database}"):
        assert run_sql(spark, "SELECT * FROM sales", database).count() == sales.count()
    with pytest.raises(AnalysisException):
        run_sql(spark, "SELECT * FROM nowhere", warehouse.database)
    assert spark.catalog.currentDatabase() == "default"


@pytest.mark.parametrize(
    "value",
    ["it's", "' OR 1 --", '" OR 1 --', "{anomes}", ":anomes", "\\", "${env:PWD}"],
)
@pytest.mark.parametrize("spelling", [":value", "{value}", "'{value}'", '"{value}"'])
def test_parameters_are_bound_as_literals(spark, spelling, value):
    template = SqlTemplate(f"SELECT {spelling} AS value", params={"value": value})
    assert collect_sorted_rows(select_periods(spark, template, [202501], "t")) == [
        ("t/anomes=202501", value)
    ]


def test_periods_override_parameters_which_override_run_dates(spark):
    template = SqlTemplate(
        "SELECT :kind AS a, :reference_date AS b, :process_date AS c, :process_end AS d",
        params={"kind": "from params", "reference_date": "from params"},
        run_dates=RunDates(202501, 202412),
    )
    [row] = collect_sorted_rows(select_periods(spark, template, [{"kind": "x"}], "t"))
    assert row == ("t/kind=x", "x", "from params", "202412", date(2025, 1, 1))


@pytest.mark.parametrize(
    ("columns", "named"),
    [
        (":kind", ":kind"),
        ("{anomes}, '{kind}'", "'kind'"),
        ("'of {kind}'", "'kind'"),
        ("'{misspelt}'", "'misspelt'"),
    ],
)
def test_period_missing_required_key_is_rejected(spark, columns, named):
    periods = [{"anomes": 202412, "kind": "a"}, {"anomes": 202501}]
    with pytest.raises(ValueError, match=named):
        select_periods(spark, SqlTemplate(f"SELECT {columns} AS kind"), periods, "t")


def test_template_supports_str_format_syntax(spark):
    template = SqlTemplate("""
        -- the month's first day
        SELECT DATE '{year}-{month:02d}-01' AS day, {year} + 1 AS next, 'it''s {{{year}}}' AS text
    """)
    [row] = collect_sorted_rows(
        select_periods(spark, template, [{"year": 2025, "month": 1}], "t")
    )
    assert row == ("t/year=2025/month=1", date(2025, 1, 1), 2026, "it's {2025}")


@pytest.mark.parametrize(
    "source",
    ["{db}.sales", "{db}.{table}", "{db}.sal{end}", "`{db}`.`sal{end}`", "{qualified}"],
)
def test_placeholders_substitute_full_and_partial_identifiers(
    spark, warehouse, sales, source
):
    params = {
        "db": warehouse.database,
        "table": "sales",
        "end": "es",
        "column": "amount",
        "id": 3,
    }
    template = SqlTemplate(
        f"SELECT {{column}} AS value_{{id}} FROM {source} WHERE id = {{id}}",
        params=params | {"qualified": f"{warehouse.database}.sales"},
    )
    assert select_periods(spark, template, [202501], "t").first().value_3 == "30"


@pytest.mark.parametrize("value", ["s WHERE 1 = 1", "s--", "s;", "s`"])
def test_identifier_placeholders_prevent_sql_injection(spark, warehouse, sales, value):
    for source, error in (
        ("sale{end}", ValueError),
        ("`sale{end}`", AnalysisException),
    ):
        template = SqlTemplate(
            f"SELECT * FROM {source}", warehouse.database, {"end": value}
        )
        with pytest.raises(error):
            select_periods(spark, template, [202501], "t")


def test_non_placeholder_braces_are_preserved(spark):
    template = SqlTemplate("SELECT :anomes RLIKE '[0-9]{6}' AS is_month, '{}' AS json")
    assert collect_sorted_rows(select_periods(spark, template, [202501], "t"))[0][
        1:
    ] == (True, "{}")


def test_limits_apply_within_each_period(spark, warehouse, sales):
    latest = """SELECT id FROM sales WHERE sold_at >= :period_start AND sold_at < :period_end
                ORDER BY id DESC LIMIT 1"""
    df = select_periods(
        spark, SqlTemplate(latest, warehouse.database), [202411, 202501], "t"
    )
    assert collect_sorted_rows(df) == [("t/anomes=202411", 2), ("t/anomes=202501", 5)]


def test_one_pass_query_returns_only_requested_months(spark, warehouse, sales):
    query = OnePassSql(
        """SELECT id, date_format(sold_at, 'yyyyMM') AS anomes FROM sales
           WHERE sold_at >= :period_start AND sold_at < :period_end""",
        warehouse.database,
    )
    df = select_periods(spark, query, [202502, 202412], "t")
    assert collect_sorted_rows(df) == [
        ("t/anomes=202412", 3, "202412"),
        ("t/anomes=202502", 6, "202502"),
    ]
    with pytest.raises(ValueError, match="plain months"):
        select_periods(spark, query, [{"anomes": 202412, "kind": "a"}], "t")
