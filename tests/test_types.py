"""Test each supported data type as a column and as a partition key."""

import pytest
from pyspark.sql.functions import lit

from monthmill import Storage
from monthmill.tables.compaction import compact_partitions
from monthmill.tables.merge import upsert
from monthmill.tables.writers import append_rows, drop_partitions, replace_table
from tests.compare import list_data_files, collect_sorted_rows

SCALAR_LITERALS = {
    "string": "'a b/c*[%20'",
    "char(3)": "'abc'",
    "varchar(5)": "'abc'",
    "tinyint": "-1",
    "smallint": "2",
    "integer": "3",
    "bigint": "4",
    "real": "0.1",
    "double": "1e-300",
    "boolean": "true",
    "decimal(38,10)": "1.50",
    "date": "'2024-02-29'",
    "timestamp": "'2024-07-01 00:30:00.000001'",
    "timestamp_ntz": "'2024-03-10 00:30:00.000001'",
}
COMPLEX_LITERALS = {
    "binary": "X'00FF'",
    "array<int>": "array(1, NULL)",
    "map<string,date>": "map('k', '2024-02-29')",
    "struct<a:int,`b c`:array<string>>": "struct(NULL, array(''))",
}


def make_single_row_df(spark, literals):
    cast_exprs = (
        f"CAST({value} AS {dtype}) AS c{i}"
        for i, (dtype, value) in enumerate(literals.items())
    )
    return spark.sql(f"SELECT {', '.join(cast_exprs)}, '202501' AS anomes")


@pytest.mark.parametrize("declared", [True, False])
@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_columns_round_trip_through_write_and_append(
    spark, warehouse, file_format, declared
):
    literals = (
        SCALAR_LITERALS if file_format == "csv" else SCALAR_LITERALS | COMPLEX_LITERALS
    )
    columns = {f"c{i}": dtype for i, dtype in enumerate(literals)} | {
        "anomes": "string"
    }
    table = warehouse.table(
        "t", columns=columns if declared else {}, storage=Storage(file_format)
    )
    df = make_single_row_df(spark, literals)
    replace_table(table, df)
    append_rows(table, df)
    assert table.read(spark).collect() == df.collect() * 2


@pytest.mark.parametrize("kind", SCALAR_LITERALS)
def test_partitions_can_be_appended_compacted_merged_and_dropped(
    spark, warehouse, kind
):
    table = warehouse.table(
        "t", columns={"n": "int", "key": kind}, partition_by=["key"]
    )
    df = spark.sql(
        f"SELECT 1 AS n, explode(array(CAST({SCALAR_LITERALS[kind]} AS {kind}), NULL)) AS key"
    )
    replace_table(table, df)
    append_rows(table, df)
    compact_partitions(spark, table)
    assert collect_sorted_rows(table.read(spark)) == collect_sorted_rows(df.union(df))
    updates_df = df.withColumn("n", lit(2))
    upsert(table, updates_df, ["key"], ["n"])
    drop_partitions(spark, table, [(None,)])
    assert collect_sorted_rows(table.read(spark)) == collect_sorted_rows(
        updates_df.dropna()
    )
    assert len(list_data_files(table.location)) == 1
