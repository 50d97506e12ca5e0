"""Round-trip tests for exports and tables across all file formats and compression codecs."""

import random
from datetime import date, datetime
from decimal import Decimal
from itertools import cycle, product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from monthmill import Storage
from monthmill.errors import SPARK_ERRORS
from monthmill.sources.files import export, read_files
from monthmill.sources.formats import COMPRESSIONS, FILE_FORMATS
from monthmill.tables.writers import append_rows, replace_table
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.compare import list_data_files, collect_sorted_rows

FORMAT_COMPRESSION_PAIRS = [
    p for p in product(FILE_FORMATS, [*COMPRESSIONS, None]) if p != ("parquet", "bzip2")
]
EXTENSIONS = {"snappy": ".snappy", "gzip": ".gz", "bzip2": ".bz2", None: ""}


@pytest.fixture(scope="module")
def awkward_rows(spark):
    edge_case_values = [
        (
            datetime(2024, 3, 10, 0, 30, 0, 1),
            date(1500, 1, 1),
            Decimal("-0.01"),
            0.1 + 0.2,
        ),
        (
            datetime(1, 1, 1),
            date(9999, 12, 31),
            Decimal("999999999999.99"),
            float("inf"),
        ),
        (None, None, None, None),
    ]
    rows = [
        (text, *values, "01")
        for text, values in zip(EDGE_CASE_STRINGS, cycle(edge_case_values))
    ]
    schema = "text string, at timestamp_ntz, day date, sum decimal(14,2), x double, anomes string"
    return spark.createDataFrame(rows, schema).coalesce(1).cache()


@pytest.mark.parametrize(("file_format", "compression"), FORMAT_COMPRESSION_PAIRS)
def test_export_round_trips_and_uses_requested_codec(
    spark, warehouse, awkward_rows, file_format, compression
):
    storage = Storage(file_format, compression)
    output_dir = warehouse.folder("out")
    export(awkward_rows, output_dir, storage, partition_by=["anomes"])
    assert collect_sorted_rows(
        read_files(spark, output_dir, awkward_rows.schema, storage)
    ) == collect_sorted_rows(awkward_rows)
    [path] = list_data_files(output_dir)
    if file_format == "parquet":
        codec = pq.read_metadata(path).row_group(0).column(0).compression
        assert codec == (compression or "uncompressed").upper()
    else:
        assert path.endswith(f".{file_format}{EXTENSIONS[compression]}")
    assert spark.catalog.listTables(warehouse.database) == []


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_written_and_appended_rows_round_trip_through_catalog(
    spark, warehouse, awkward_rows, file_format
):
    table = warehouse.table("t", storage=Storage(file_format, "gzip"))
    replace_table(table, awkward_rows)
    append_rows(table, awkward_rows)
    assert collect_sorted_rows(spark.table(table.full_name)) == collect_sorted_rows(
        awkward_rows.union(awkward_rows)
    )
    assert all(".gz" in Path(path).suffixes for path in list_data_files(table.location))


@pytest.mark.parametrize("file_format", ["csv", "json"])
@pytest.mark.parametrize("width", [1, 3])
def test_special_character_combinations_round_trip(
    spark, warehouse, file_format, width
):
    texts = [
        None,
        *("".join(p) for n in range(5) for p in product(',"\\\r\n \t#N\0', repeat=n)),
    ]
    columns = [random.Random(seed).sample(texts, len(texts)) for seed in range(width)]
    df = spark.createDataFrame(
        zip(*columns), ", ".join(f"c{i} string" for i in range(width))
    )
    storage = Storage(file_format, None)
    output_dir = warehouse.folder("out")
    export(df, output_dir, storage)
    assert collect_sorted_rows(
        read_files(spark, output_dir, df.schema, storage)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_long_strings_are_not_truncated(spark, warehouse, file_format):
    df = spark.range(1).selectExpr("repeat(string(id), 22000000) AS text")
    storage = Storage(file_format, None)
    stored_df = replace_table(
        warehouse.table("t", partition_by=(), storage=storage), df
    )
    assert collect_sorted_rows(stored_df.selectExpr("length(text)")) == [(22_000_000,)]


def test_malformed_record_raises_instead_of_returning_nulls(spark, tmp_path):
    # The second record is deliberately truncated.
    (tmp_path / "part.json").write_text('{"id": 1}\n{"id": ')
    with pytest.raises(SPARK_ERRORS, match="MALFORMED_RECORD"):
        read_files(
            spark, str(tmp_path), spark.range(1).schema, Storage("json", None)
        ).collect()


def test_partition_values_remain_strings(spark, warehouse):
    values = ["01", "1", "007", "a/b", "k=v w", "50%2F", "", None]
    df = spark.createDataFrame(enumerate(values), "id int, branch string")
    export(df, warehouse.folder("out"), partition_by=["branch"])
    result_df = read_files(spark, warehouse.folder("out"), df.schema)
    assert collect_sorted_rows(result_df) == [
        (i, value or None) for i, value in enumerate(values)
    ]


def test_export_does_not_overwrite_existing_files(spark, warehouse):
    export(spark.range(3), warehouse.folder("out"))
    files_before = list_data_files(warehouse.folder("out"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export(spark.range(5), warehouse.folder("out"))
    assert list_data_files(warehouse.folder("out")) == files_before


def test_csv_export_rejects_nested_columns(spark, warehouse):
    with pytest.raises(AnalysisException, match="tags"):
        export(
            spark.sql("SELECT array(1) AS tags"),
            warehouse.folder("out"),
            Storage("csv"),
        )


@pytest.mark.parametrize(
    "pair",
    [
        ("orc", None),
        ("PARQUET", None),
        ("csv", "zstd"),
        ("csv", ""),
        ("parquet", "bzip2"),
    ],
)
def test_unsupported_storage_is_rejected(pair):
    with pytest.raises(ValueError):
        Storage(*pair)
