"""End-to-end model tests: config files, audiences, upstream failure gating and the base table."""

import tomllib
from pathlib import Path

import pytest

from monthmill import Storage, Warehouse, build_model, model_builds, read_model_file
from tests.compare import list_data_files, collect_sorted_rows

MODEL_TOML = """
reference_date = 202501
process_date = 202412

[defaults]
group = "recent"
params = { fee = 1, unit = 1 }

[groups.recent]
trailing_months = 3

[audiences]
busy = "n > 1"

[tables.buyers]
audiences = ["default", "busy"]
inputs = { sales = "sold_at" }
sql = '''SELECT customer, count(*) AS n, :anomes AS anomes FROM sales
         WHERE sold_at >= :period_start AND sold_at < :period_end GROUP BY customer'''

[tables.spend]
params = { unit = 100 }
sql = '''SELECT customer, sum(int(amount)) * :unit + :fee AS cents, :anomes AS anomes FROM sales
         WHERE sold_at >= :period_start AND sold_at < :period_end AND customer <> 2
         GROUP BY customer'''

[base_tables.abt]
population = "buyers"
features = ["spend"]
entity = ["customer"]
flag_presence = true
"""


@pytest.fixture
def model():
    return tomllib.loads(MODEL_TOML)


def run(spark, model, warehouse):
    reports = build_model(spark, model_builds(model, warehouse))
    return {report.table.name: report for report in reports}


def test_base_table_has_population_rows_with_prefixed_features(
    spark, warehouse, sales, model
):
    reports = run(spark, model, warehouse)
    assert {report.state for report in reports.values()} == {"success"}
    abt_df = reports["abt"].table.read(spark)
    assert abt_df.columns == ["customer", "n", "spend_cents", "has_spend", "anomes"]
    assert collect_sorted_rows(abt_df) == [
        (1, 1, 1001, True, "202411"),
        (1, 1, 3001, True, "202412"),
        (1, 2, 4001, True, "202501"),
        (2, 1, None, False, "202411"),
    ]
    assert collect_sorted_rows(reports["buyers_busy"].table.read(spark)) == [
        (1, 2, "202501")
    ]


def test_audience_table_keeps_earlier_months_in_append_mode(
    spark, warehouse, sales, model
):
    model["audiences"]["busy"] = "customer = 1"
    for month in (202411, 202412):
        model["tables"]["buyers"] |= {"mode": "append", "periods": [month]}
        audience_table = run(spark, model, warehouse)["buyers_busy"].table
    assert collect_sorted_rows(audience_table.read(spark)) == [
        (1, 1, "202411"),
        (1, 1, "202412"),
    ]


def test_failed_primary_table_blocks_only_base_table(spark, warehouse, sales, model):
    abt = run(spark, model, warehouse)["abt"].table
    rows_before = collect_sorted_rows(abt.read(spark))
    files_before = list_data_files(abt.location)
    reports = run(spark, model | {"reference_date": 202502}, warehouse)
    assert [name for name, report in reports.items() if report.state == "fail"] == [
        "spend",
        "abt",
    ]
    assert [period.month for period in reports["spend"].landed] == ["202412", "202501"]
    assert reports["abt"].outcomes[0].error == "Blocked by failed tables: spend"
    assert (collect_sorted_rows(abt.read(spark)), list_data_files(abt.location)) == (
        rows_before,
        files_before,
    )


def test_blocked_build_error_lists_all_failed_upstream_tables(
    spark, warehouse, sales, model
):
    reports = run(spark, model | {"reference_date": 202503}, warehouse)
    assert reports["buyers"].refused and reports["buyers_busy"].refused
    assert reports["abt"].outcomes[0].error.endswith("buyers, buyers_busy, spend")
    assert not reports["abt"].table.exists(spark)


def test_feature_table_with_duplicate_join_keys_is_rejected(
    spark, warehouse, sales, model
):
    model["tables"]["spend"][
        "sql"
    ] = "SELECT customer, id, :anomes AS anomes FROM sales"
    abt_report = run(spark, model, warehouse)["abt"]
    assert (
        abt_report.state == "fail" and "repeat the key" in abt_report.outcomes[0].error
    )
    assert not abt_report.table.exists(spark)


def test_config_precedence_and_table_naming(model):
    model["naming"] = {"namespace": "risk_", "model": "churn", "version": 2}
    model["groups"]["recent"] |= {"format": "csv", "compression": "gzip"}
    model["tables"]["spend"] |= {
        "compression": "none",
        "periods": [202401],
        "mode": "append",
    }
    buyers, buyers_busy, spend, abt = model_builds(
        model, Warehouse("db", "s3a://lake.invalid/db/")
    )
    assert buyers_busy.table.full_name == "db.risk_churn2_buyers_busy"
    assert buyers_busy.table.location == "s3a://lake.invalid/db/risk_churn2_buyers_busy"
    assert (buyers.table.storage, buyers.mode) == (Storage("csv", "gzip"), "overwrite")
    assert (spend.table.storage, spend.mode) == (Storage("csv", None), "append")
    assert [period.month for period in spend.periods] == ["202401"]
    assert abt.after == [build.table.name for build in (buyers, buyers_busy, spend)]


@pytest.mark.parametrize(
    ("mistake", "message"),
    [
        ({"fromat": "csv"}, "fromat"),
        ({"format": "orc"}, "orc"),
        ({"compression": "zstd"}, "zstd"),
        ({"mode": "upsert"}, "upsert"),
        ({"group": "other"}, "other"),
        ({"audiences": ["idle"]}, "idle"),
        ({"columns": {"customer": "int"}}, "no declared type"),
        ({"columns": {"customer": "number", "anomes": "string"}}, "number"),
        ({"periods": [202501, 202501]}, "more than once"),
        ({"sql": ""}, "empty"),
        ({"periods": 202501}, "must be list"),
        ({"after": ["nothing"]}, "nothing"),
        ({"after": ["abt"]}, "circle"),
        ({"partitions_values": [{"month": 202501}]}, "partition keys"),
        ({"source_columns": {"elsewhere": {}}}, "elsewhere"),
        ({"overrides": {"busy": {"format": "json"}}}, "busy"),
        ({"audiences": ["busy"], "overrides": {"busy": {"sql": "SELECT 1"}}}, "sql"),
        ({"arrivals": {"sales": "sold_at"}}, "inputs of spend"),
    ],
)
def test_invalid_config_fails_before_any_write(
    spark, warehouse, model, mistake, message
):
    model["tables"]["spend"] |= mistake
    with pytest.raises(ValueError, match=message):
        run(spark, model, warehouse)
    assert list(Path(warehouse.root).iterdir()) == []


@pytest.mark.parametrize("folder", ["buyers", "buyers/inner"])
def test_overlapping_table_locations_are_rejected(spark, warehouse, model, folder):
    model["tables"]["spend"]["location"] = warehouse.folder(folder)
    with pytest.raises(ValueError, match="folder of its own"):
        run(spark, model, warehouse)


def test_yaml_and_toml_parse_to_same_model(tmp_path, model):
    yaml = pytest.importorskip("yaml")
    (tmp_path / "m.toml").write_text(MODEL_TOML)
    (tmp_path / "m.yml").write_text(yaml.safe_dump(model))
    assert read_model_file(tmp_path / "m.yml") == read_model_file(tmp_path / "m.toml")
