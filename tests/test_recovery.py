"""Test table recovery across processes and after catalog loss."""

import subprocess
import sys
from dataclasses import replace
from pathlib import Path

from monthmill import (
    SqlTemplate,
    Storage,
    TableBuild,
    Warehouse,
    build_table,
    recover_tables,
)
from monthmill.cli import main
from monthmill.plans.incremental import roll_window
from monthmill.tables.cleanup import purge_table
from monthmill.tables.compaction import compact_partitions
from monthmill.tables.writers import append_rows, replace_table
from tests.compare import list_data_files, collect_sorted_rows

TABLE_NAMES = ("appended", "overwritten", "rolled", "compacted", "purged")
MODEL_TOML = """
reference_date = 202412
process_date = 202411
defaults = { trailing_months = 2, sql = "SELECT 1 AS run_no, :anomes AS anomes" }
""" + "".join(f"[tables.{name}]\n" for name in TABLE_NAMES)
SECOND_RUN_QUERY = SqlTemplate("SELECT 2 AS run_no, :anomes AS anomes")


def test_tables_built_by_another_process_can_be_modified(spark, warehouse, tmp_path):
    (tmp_path / "model.toml").write_text(MODEL_TOML)
    warehouse_args = ["--database", warehouse.database, "--location", warehouse.root]
    script = "import sys; sys.path.insert(0, sys.argv.pop(1)); import runpy; "
    script += "runpy.run_module('monthmill', run_name='__main__')"
    command = [
        sys.executable,
        "-c",
        script,
        Path(__file__).parents[1],
        "build",
        "model.toml",
    ]
    subprocess.run(
        [*command, *warehouse_args],
        cwd=tmp_path,
        check=True,
        capture_output=True,
        timeout=300,
    )
    first_run_files = set(list_data_files(warehouse.root).values())
    appended, overwritten, rolled, compacted, purged = map(warehouse.table, TABLE_NAMES)

    for table in (appended, compacted):
        assert (
            build_table(
                spark, TableBuild(table, SECOND_RUN_QUERY, [202412], "append")
            ).kept
            == {}
        )
    retention_cases = [
        (
            build_table(
                spark, TableBuild(overwritten, SECOND_RUN_QUERY, [202501])
            ).kept,
            2,
        ),
        (roll_window(spark, rolled, SECOND_RUN_QUERY, 202501, 2).kept, 1),
        (compact_partitions(spark, compacted).kept, 1),
        (purge_table(spark, purged).kept, 2),
    ]

    for retained, n_files in retention_cases:
        [(folder, n_bytes)] = retained.items()
        sizes = [Path(path).stat().st_size for path in list_data_files(folder)]
        assert len(sizes) == n_files and n_bytes >= sum(sizes)
    assert first_run_files < set(list_data_files(warehouse.root).values())
    for table, expected in [
        (appended, [(1, 202411), (1, 202412), (2, 202412)]),
        (compacted, [(1, 202411), (1, 202412), (2, 202412)]),
        (overwritten, [(2, 202501)]),
        (rolled, [(1, 202412), (2, 202501)]),
    ]:
        assert collect_sorted_rows(spark.read.parquet(table.location)) == expected
        assert collect_sorted_rows(table.read(spark)) == [
            (run_no, str(month)) for run_no, month in expected
        ]
    assert "purged" not in [table.name for table in recover_tables(spark, warehouse)]


def test_recovery_restores_table_definitions_and_data(spark, warehouse, capsys):
    original_table = warehouse.table(
        "text",
        columns={"note": "string", "anomes": "string", "branch": "int"},
        partition_by=["anomes", "branch"],
        storage=Storage("csv", "gzip"),
        description="Notes",
        comments={"note": "Free text"},
    )
    df = spark.sql("SELECT 'a,\"b\"\\nc' AS note, '000101' AS anomes, 7 AS branch")
    replace_table(original_table, df)
    append_rows(warehouse.table("empty"), df.limit(0))
    partial = TableBuild(warehouse.table("partly"), SECOND_RUN_QUERY, [202411, 202412])
    build_table(spark, replace(partial, partitions_values=[{"anomes": 202412}]))
    df.write.parquet(warehouse.folder("foreign"))
    files_before = list_data_files(warehouse.root)

    new_warehouse = Warehouse(Warehouse.scratch(spark).database, warehouse.root)
    assert (
        main(
            [
                "recover",
                "--database",
                new_warehouse.database,
                "--location",
                new_warehouse.root,
            ]
        )
        == 0
    )
    assert len(capsys.readouterr().out.splitlines()) == 3
    empty, partial, text = recover_tables(spark, new_warehouse)
    assert text == replace(original_table, database=new_warehouse.database)
    assert collect_sorted_rows(text.read(spark)) == collect_sorted_rows(df)
    assert spark.catalog.getTable(text.full_name).description == "Notes"
    assert empty.read(spark).collect() == [] and empty.exists(spark)
    assert collect_sorted_rows(partial.read(spark)) == [(2, "202412")]
    assert list_data_files(warehouse.root) == files_before
