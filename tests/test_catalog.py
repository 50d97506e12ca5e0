"""Tests for table registration, schema inference and partition repair over existing files."""

from dataclasses import replace

import pytest

from monthmill import Storage, Table
from monthmill.sources.files import export
from monthmill.tables import catalog
from monthmill.tables.inference import infer_table
from monthmill.tables.writers import replace_table
from tests.compare import list_data_files, collect_sorted_rows

COLUMNS = {"id": "int", "anomes": "string"}
TRICKY_COMMENT = "it's \\ 100% ${spark.app.name} :marker; -- \n done"


def deliver(spark, table, select_list, keys=("anomes",)):
    export(
        spark.sql(f"SELECT {select_list}"),
        table.location,
        partition_by=keys,
        append=True,
    )


@pytest.mark.parametrize(
    "change",
    [
        {"name": "a b"},
        {"name": "../t"},
        {"database": "a.b.c"},
        {"location": ""},
        {"location": "relative/t"},
        {"location": "/"},
        {"location": "s3://lake.invalid/"},
        {"partition_by": ["region"]},
        {"partition_by": "anomes", "columns": {}},
        {"partition_by": ["anomes", "anomes"]},
        {"partition_by": ["id", "anomes"]},
        {"comments": {"other": "?"}},
    ],
)
def test_invalid_table_definitions_are_rejected(change):
    valid_table = Table("lake.risk", "t", "s3://lake.invalid/t", COLUMNS)
    with pytest.raises(ValueError):
        replace(valid_table, **change)


def test_declared_columns_match_files_by_name(spark, warehouse):
    table = warehouse.table(
        "t",
        columns={"absent": "string", "b": "int", "a": "int", "anomes": "string"},
        description=TRICKY_COMMENT,
        comments={"a": TRICKY_COMMENT, "anomes": "The month"},
    )
    deliver(spark, table, "1 AS a, 2 AS b, 3 AS hidden, '202501' AS anomes")
    catalog.register_table(spark, table)
    assert collect_sorted_rows(table.read(spark)) == [(None, 2, 1, "202501")]
    assert spark.catalog.getTable(table.full_name).description == TRICKY_COMMENT
    comments = [
        column.description for column in spark.catalog.listColumns(table.full_name)
    ]
    assert comments == [None, None, TRICKY_COMMENT, "The month"]


@pytest.mark.parametrize(
    ("mode", "first_column"), [("overwrite", "other"), ("append", "id")]
)
def test_reregistering_preserves_data_files(spark, warehouse, mode, first_column):
    table = warehouse.table("t", columns=COLUMNS)
    deliver(spark, table, "1 AS id, 1 AS other, '202501' AS anomes")
    files_before = list_data_files(table.location)
    catalog.register_table(spark, table)
    redeclared_table = replace(table, columns={"other": "int", "anomes": "string"})
    catalog.register_table(spark, redeclared_table, mode)
    assert table.read(spark).columns == [first_column, "anomes"]
    assert collect_sorted_rows(table.read(spark)) == [(1, "202501")]
    assert list_data_files(table.location) == files_before
    assert [entry.name for entry in spark.catalog.listTables(warehouse.database)] == [
        "t"
    ]


def test_database_name_can_be_catalog_qualified(spark, warehouse):
    table = Table(f"spark_catalog.{warehouse.database}", "t", warehouse.folder("t"))
    for row_count in (1, 2):
        df = spark.range(row_count).selectExpr("id", "'202501' AS anomes")
        assert replace_table(table, df).count() == row_count


def test_managed_table_with_same_name_is_not_dropped(spark, warehouse):
    table = Table(
        warehouse.database, "t", warehouse.folder("elsewhere"), partition_by=()
    )
    spark.range(2).write.saveAsTable(table.full_name)
    with pytest.raises(ValueError, match="not an external table"):
        replace_table(table, spark.range(5))
    assert table.read(spark).count() == 2


def test_repair_discovers_new_partitions_and_is_idempotent(spark, warehouse):
    table = warehouse.table("t", columns=COLUMNS)
    deliver(spark, table, "1 AS id, '202412' AS anomes")
    catalog.register_table(spark, table)
    deliver(spark, table, "2 AS id, '202501' AS anomes")
    assert collect_sorted_rows(table.read(spark)) == [(1, "202412")]
    assert catalog.repair_partitions(spark, table.full_name) == {("202501",)}
    assert collect_sorted_rows(table.read(spark)) == [(1, "202412"), (2, "202501")]
    assert catalog.repair_partitions(spark, table.full_name) == set()


def test_repair_discovers_new_files_in_unpartitioned_table(spark, warehouse):
    table = warehouse.table("t", columns={"id": "int"}, partition_by=())
    deliver(spark, table, "1 AS id", keys=())
    catalog.register_table(spark, table)
    assert table.read(spark).count() == 1
    deliver(spark, table, "2 AS id", keys=())
    assert catalog.repair_partitions(spark, table.full_name) == set()
    assert table.read(spark).count() == 2


def test_add_partitions_registers_only_specified_partitions(spark, warehouse):
    table = warehouse.table("t", columns=COLUMNS)
    deliver(
        spark,
        table,
        "1 AS id, explode(array('202412', '202501', 'a/b', NULL)) AS anomes",
    )
    catalog.register_table(spark, table, partitions={})
    assert table.read(spark).isEmpty()
    partition_specs = [
        {"anomes": value} for value in (202501, "202501", 203001, "a/b", None)
    ]
    for _ in range(2):
        catalog.add_partitions(spark, table.full_name, [*partition_specs, {}])
        assert collect_sorted_rows(table.read(spark)) == [
            (1, "202501"),
            (1, "a/b"),
            (1, None),
        ]
    with pytest.raises(ValueError, match="partition keys"):
        catalog.add_partitions(spark, table.full_name, [{"month": 202412}])


def test_inference_merges_schemas_and_keeps_partition_keys_as_strings(spark, warehouse):
    table = warehouse.table(
        "t", description="Found", comments={"late": "Added later", "due": "?"}
    )
    keys = ["anomes", "branch"]
    deliver(spark, table, "1 AS id, '202412' AS anomes, '01' AS branch", keys)
    deliver(
        spark,
        table,
        "2 AS id, array(1.5) AS late, '202501' AS anomes, '1' AS branch",
        keys,
    )
    inferred = infer_table(spark, table)
    assert inferred.columns == {"id": "int", "late": "array<decimal(2,1)>"}
    assert inferred.partition_types == {"anomes": "string", "branch": "string"}
    assert inferred.partitions == {("202412", "01"), ("202501", "1")}
    assert collect_sorted_rows(table.read(spark)) == [
        (1, None, "202412", "01"),
        (2, [1.5], "202501", "1"),
    ]
    assert spark.catalog.getTable(table.full_name).description == "Found"
    assert spark.catalog.listColumns(table.full_name)[1].description == "Added later"


def test_inference_in_append_mode_registers_all_inferred_columns(spark, warehouse):
    table = warehouse.table("t", description="Kept")
    deliver(spark, table, "1 AS a, '202412' AS anomes")
    infer_table(spark, table)
    deliver(spark, table, "2 AS a, 3 AS b, '202501' AS anomes")
    assert list(infer_table(spark, warehouse.table("t"), "append").columns) == [
        "a",
        "b",
    ]
    assert collect_sorted_rows(table.read(spark)) == [
        (1, None, "202412"),
        (2, 3, "202501"),
    ]
    assert spark.catalog.getTable(table.full_name).description == "Kept"
    catalog.register_table(
        spark, replace(table, columns={"a": "string", "anomes": "string"})
    )
    with pytest.raises(ValueError, match="other types"):
        infer_table(spark, table, "append")


def test_inference_raises_without_files_or_on_conflicting_types(spark, warehouse):
    table = warehouse.table("t")
    with pytest.raises(ValueError, match="No single schema"):
        infer_table(spark, table)
    deliver(spark, table, "1 AS id, '202412' AS anomes")
    deliver(spark, table, "1L AS id, '202501' AS anomes")
    with pytest.raises(ValueError, match="No single schema"):
        infer_table(spark, table)
    with pytest.raises(ValueError, match="Only Parquet"):
        infer_table(spark, replace(table, storage=Storage("csv")))
    assert not table.exists(spark)
