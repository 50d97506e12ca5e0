"""Tests for the command-line interface."""

import os
import re
from pathlib import Path

import pytest

from monthmill import jobs
from monthmill.cli import main
from tests.compare import list_stored_months, collect_sorted_rows
from tests.test_model import MODEL_TOML


@pytest.fixture
def model_args(tmp_path, warehouse, sales):
    path = tmp_path / "model.toml"
    path.write_text(MODEL_TOML)
    return [str(path), "--database", warehouse.database, "--location", warehouse.root]


def test_check_prints_build_order_without_writing(spark, warehouse, model_args, capsys):
    assert main(["check", *model_args]) == 0
    output = capsys.readouterr().out.replace(f"{warehouse.database}.", "")
    assert output.splitlines() == ["1. buyers, spend", "2. buyers_busy", "3. abt"]
    assert not warehouse.table("buyers").exists(spark)


def test_build_reports_period_status_and_sets_exit_code(model_args, capsys):
    assert main(["build", *model_args]) == 0
    assert "abt/anomes=202411\tsuccess\t2 rows" in capsys.readouterr().out
    assert main(["build", *model_args, "--reference-date", "202502"]) == 1
    assert (
        "abt/anomes=202502\tfail\tBlocked by failed tables: spend"
        in capsys.readouterr().out
    )
    assert main(["build", *model_args, "--reference-date", "soon"]) == 2
    assert "not a month" in capsys.readouterr().err


def test_readme_example_model_builds(spark, awkward_dir, warehouse, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    (tmp_path / "model.toml").write_text(
        re.search(r"```toml\n(.*?)```", readme, re.DOTALL)[1]
    )
    build_args = [
        *("build", str(tmp_path / "model.toml")),
        *("--database", warehouse.database, "--location", warehouse.root),
        *("--source", "snapshots", f"{awkward_dir}/publico_layout9.parquet"),
        *("--source", "web_events", f"{awkward_dir}/web_events.parquet"),
    ]
    assert main(build_args) == 0
    assert (
        not warehouse.table("abt").read(spark).filter("web_n_simulations > 0").isEmpty()
    )


def parse_built_periods(capsys):
    return sorted(line.split()[0] for line in capsys.readouterr().out.splitlines())


def test_roll_builds_only_the_new_month(warehouse, model_args, capsys):
    Path(model_args[0]).write_text(
        MODEL_TOML.replace("trailing_months = 3", "trailing_months = 2")
    )
    assert main(["roll", *model_args, "--reference-date", "202412"]) == 0
    assert len(parse_built_periods(capsys)) == 8
    assert main(["roll", *model_args]) == 0
    assert [period[-6:] for period in parse_built_periods(capsys)] == ["202501"] * 4
    assert list_stored_months(warehouse.table("abt")) == {"202412", "202501"}


def test_refresh_propagates_new_rows_to_base_table(model_args, capsys):
    arrivals_config = '[tables.buyers]\narrivals = { sales = "sold_at" }'
    Path(model_args[0]).write_text(
        MODEL_TOML.replace("[tables.buyers]", arrivals_config)
    )
    assert main(["build", *model_args]) == 0
    capsys.readouterr()
    assert main(["refresh", *model_args, "--since", "2025-01-16"]) == 0
    assert parse_built_periods(capsys) == [
        f"{t}/anomes=202501" for t in ("abt", "buyers", "buyers_busy")
    ]


def test_retry_and_gate_check_use_build_log(
    spark, warehouse, model_args, tmp_path, capsys
):
    february_args = [*model_args, "--reference-date", "202502"]
    assert main(["build", *february_args]) == 1
    capsys.readouterr()
    Path(model_args[0]).write_text(
        MODEL_TOML.replace("int(amount)", "try_cast(amount AS INT)")
    )
    assert main(["retry", *february_args]) == 0
    assert parse_built_periods(capsys) == [
        *(f"abt/anomes={month}" for month in (202412, 202501, 202502)),
        "spend/anomes=202502",
    ]
    export_args = [
        "SELECT * FROM run_log",
        str(tmp_path / "build_log.parquet"),
        *model_args[1:],
    ]
    assert main(["export", *export_args, "--compression", "gzip"]) == 0
    assert main(["export", *export_args]) == 1
    assert collect_sorted_rows(jobs.check_run_gates(spark, str(tmp_path))) == [
        (1, 4, 2, "abt,spend", "fail"),
        (2, 2, 0, "", "ok"),
    ]


def test_run_saves_job_result_as_table(spark, awkward_dir, warehouse):
    warehouse_args = ["--database", warehouse.database, "--location", warehouse.root]
    run_args = [
        "run",
        "check_source_months",
        "--data",
        awkward_dir,
        "--reference-date",
        "202412",
    ]
    assert main([*run_args, "--save-as", "gaps"]) == 2
    assert main([*run_args, *warehouse_args, "--save-as", "gaps"]) == 0
    assert (
        warehouse.table("gaps").read(spark).agg({"anomes": "min"}).first()[0]
        == "202401"
    )


def test_run_fails_when_build_is_rejected(spark, awkward_dir):
    run_args = ["run", "build_population", "--data", os.path.relpath(awkward_dir)]
    assert main(run_args) == 0
    assert main([*run_args, "--reference-date", "202408"]) == 1


def test_follow_and_load_scores_commands(
    spark, awkward_dir, warehouse, tmp_path, capsys
):
    warehouse_args = ["--database", warehouse.database, "--location", warehouse.root]
    assert (
        main(["follow", "publico_layout9", "--data", awkward_dir, *warehouse_args]) == 0
    )
    assert warehouse.table("current_audiences").read(spark).count() == 72
    assert main(["follow", "table_specs", "--data", awkward_dir, *warehouse_args]) == 2

    (tmp_path / "scores.csv").write_text("1;2;2024-01-31;\n3;4;2024-02-01;\nbroken\n")
    assert main(["load-scores", str(tmp_path), "--format", "csv", *warehouse_args]) == 0
    assert re.findall(r"\d+ rows", capsys.readouterr().out) == ["2 rows", "1 rows"]


def test_infer_and_add_partitions_register_external_files(spark, warehouse, capsys):
    table = warehouse.table("t")
    spark.range(1).write.parquet(f"{table.location}/anomes=202411")
    assert main(["infer", table.full_name, table.location]) == 0
    assert capsys.readouterr().out.split() == ["id", "bigint", "anomes", "string"]
    for month in (202412, 202501):
        spark.range(1).write.parquet(f"{table.location}/anomes={month}")
    assert main(["add-partitions", table.full_name, "anomes=202501"]) == 0
    assert collect_sorted_rows(table.read(spark)) == [(0, "202411"), (0, "202501")]


def test_every_job_is_listed(capsys):
    assert main(["list-jobs"]) == 0
    assert capsys.readouterr().out.splitlines()[::2] == jobs.__all__
    readme = Path(jobs.__file__).with_name("README.md").read_text()
    assert [name for name in jobs.__all__ if f"`{name}`" not in readme] == []
