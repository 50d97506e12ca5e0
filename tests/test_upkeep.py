"""Tests for table maintenance: incremental refreshes, merges, compaction and purging."""

from dataclasses import replace
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql.functions import col, collect_set, expr, when

from monthmill import OnePass, Storage, Table, jobs
from monthmill.jobs.raw import RawTables
from monthmill.jobs.upkeep.snapshots import merge_legacy_history
from monthmill.operators.rows import create_literal_df
from monthmill.plans.incremental import rebuild_months, refresh_late_months, roll_window
from monthmill.sources.files import export
from monthmill.tables import catalog, merge
from monthmill.tables.cleanup import PurgeResult, purge_table
from monthmill.tables.compaction import compact_partitions, get_partition_usage
from monthmill.tables.merge import append_changes, insert_missing, upsert
from monthmill.tables.writers import append_rows, replace_partitions, replace_table
from tests.compare import (
    list_data_files,
    list_month_files,
    list_stored_months,
    collect_sorted_rows,
)

KEY = ["id", "anomes"]
INITIAL_ROWS = [(1, 1, "202411"), (2, 1, "202412"), (3, 1, "202501")]


def make_df(spark, rows):
    records = (dict(zip(("id", "version", "anomes"), row)) for row in rows)
    return create_literal_df(spark, records, "id int, version int, anomes string")


def source(spark, rows):
    return OnePass(lambda _: make_df(spark, rows), drop_other_months=True)


@pytest.fixture
def table(spark, warehouse):
    target_table = warehouse.table("t")
    replace_table(target_table, make_df(spark, INITIAL_ROWS))
    return target_table


def test_refresh_rebuilds_only_months_with_late_arriving_rows(spark, table):
    november_files = list_month_files(table, 202411)
    late_df = spark.sql(
        "SELECT explode(array(DATE '2024-12-31', DATE '2025-02-01', NULL)) AS day"
    )
    query = source(spark, [(1, 2, "202411"), (2, 2, "202412"), (4, 2, "202502")])
    assert refresh_late_months(table, query, late_df, "day") == ["202412", "202502"]
    assert collect_sorted_rows(table.read(spark)) == [
        INITIAL_ROWS[0],
        (2, 2, "202412"),
        INITIAL_ROWS[2],
        (4, 2, "202502"),
    ]
    assert list_month_files(table, 202411) == november_files
    assert len(list_data_files(table.location)) == 4


def test_rebuild_drops_partition_when_result_is_empty(spark, table):
    rebuild_months(spark, table, source(spark, []), ["202412"])
    assert collect_sorted_rows(table.read(spark)) == [INITIAL_ROWS[0], INITIAL_ROWS[2]]
    assert list_stored_months(table) == {"202411", "202501"}


def test_roll_window_adds_new_month_and_drops_oldest(spark, table):
    retained_files = list_month_files(table, 202412) | list_month_files(table, 202501)
    for version in (2, 3):
        query = source(spark, [(9, version, "202412"), (4, version, "202502")])
        roll_window(spark, table, query, 202502, 3)
        assert collect_sorted_rows(table.read(spark)) == [
            *INITIAL_ROWS[1:],
            (4, 2, "202502"),
        ]
    assert list_stored_months(table) == {"202412", "202501", "202502"}
    assert retained_files.items() < list_data_files(table.location).items()


def test_append_ignores_committed_task_output_from_killed_job(spark, table):
    location = catalog.describe(spark, table.full_name).location
    orphaned_task_dir = (
        f"{location}/_temporary/0/task_202501010000000000000000000000001_0001_m_000000"
    )
    export(
        make_df(spark, [(4, 1, "202501")]), orphaned_task_dir, partition_by=["anomes"]
    )
    append_rows(table, make_df(spark, [(4, 1, "202501")]))
    assert collect_sorted_rows(table.read(spark)) == [*INITIAL_ROWS, (4, 1, "202501")]


def test_append_adds_rows_to_replaced_partition(spark, table):
    replace_partitions(table, make_df(spark, [(2, 2, "202412")]))
    append_rows(table, make_df(spark, [(4, 1, "202412")]))
    assert collect_sorted_rows(table.read(spark)) == [
        INITIAL_ROWS[0],
        (2, 2, "202412"),
        INITIAL_ROWS[2],
        (4, 1, "202412"),
    ]


@pytest.mark.parametrize("partition_by", [["anomes"], ["anomes", "id"], []])
def test_upsert_is_order_independent_and_idempotent(spark, warehouse, partition_by):
    batches = [
        [
            (1, 1, "202411"),
            (1, 3, "202411"),
            (2, 1, "a/b"),
            (3, 5, None),
            (4, 1, "202411"),
        ],
        [(1, 2, "202411"), (1, 1, "a/b"), (2, 2, "a/b"), (3, 6, "")],
    ]
    for index, ordered_batches in enumerate(permutations(batches)):
        table = warehouse.table(f"t{index}", partition_by=partition_by)
        for batch in (*ordered_batches, ordered_batches[0], []):
            upsert(table, make_df(spark, batch), KEY, ["version"])
        missing_month_rows = (
            [(3, 6, None)] if partition_by else [(3, 5, None), (3, 6, "")]
        )
        expected_rows = [
            (1, 1, "a/b"),
            (1, 3, "202411"),
            (2, 2, "a/b"),
            *missing_month_rows,
            (4, 1, "202411"),
        ]
        assert (
            collect_sorted_rows(table.read(spark).select("id", "version", "anomes"))
            == expected_rows
        )


def test_replayed_upsert_does_not_rewrite_files(spark, table):
    files_before = list_data_files(table.location)
    upsert(table, make_df(spark, [INITIAL_ROWS[0], (2, 0, "202412")]), KEY, ["version"])
    assert list_data_files(table.location) == files_before


@pytest.mark.parametrize("threshold", ["10m", "10k", "-1"])
def test_merge_keys_are_null_safe_at_any_broadcast_threshold(
    spark, warehouse, configure, threshold
):
    table = warehouse.table("t")
    initial_df = spark.range(20_000).selectExpr(
        "int(nullif(id, 0)) id", "1 version", "'202501' anomes"
    )
    replace_table(table, initial_df)
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    upsert(
        table, make_df(spark, [(None, 2, "202501"), (5, 2, "202501")]), KEY, ["version"]
    )
    insert_missing(table, make_df(spark, [(None, 3, "202501")]), KEY)
    changed_df = table.read(spark).filter("id IS NULL OR version > 1")
    assert collect_sorted_rows(changed_df) == [(5, 2, "202501"), (None, 2, "202501")]


def test_empty_keys_option_preserves_empty_string_partition_values(spark, warehouse):
    table = warehouse.table("t", empty_keys=True)
    for version in (1, 2):
        upsert(table, make_df(spark, [(1, version, "")]), KEY, ["version"])
    insert_missing(table, make_df(spark, [(1, 3, ""), (2, 3, "")]), KEY)
    assert collect_sorted_rows(table.read(spark)) == [(1, 2, ""), (2, 3, "")]


def test_append_changes_deduplicates_at_small_file_limit(spark, table, monkeypatch):
    monkeypatch.setattr(merge, "MAX_SMALL_FILES", 2)
    append_changes(
        table, make_df(spark, [INITIAL_ROWS[0], (2, 2, "202412")]), KEY, ["version"]
    )
    assert collect_sorted_rows(table.read(spark)) == [
        *INITIAL_ROWS[:2],
        (2, 2, "202412"),
        INITIAL_ROWS[2],
    ]
    append_changes(table, make_df(spark, [(2, 3, "202412")]), KEY, ["version"])
    assert collect_sorted_rows(table.read(spark)) == [
        INITIAL_ROWS[0],
        (2, 3, "202412"),
        INITIAL_ROWS[2],
    ]


def test_insert_missing_does_not_update_existing_rows(spark, table):
    for _ in range(2):
        insert_missing(table, make_df(spark, [(1, 2, "202411"), (1, 2, "202412")]), KEY)
        assert collect_sorted_rows(table.read(spark)) == [
            INITIAL_ROWS[0],
            (1, 2, "202412"),
            *INITIAL_ROWS[1:],
        ]


def test_migration_quarantines_invalid_rows_and_is_idempotent(
    spark, awkward_dir, warehouse
):
    migrated_rows = collect_sorted_rows(
        jobs.migrate_legacy_layout(spark, awkward_dir, warehouse)
    )
    history_table = warehouse.table("snapshot_history")
    quarantine_table = warehouse.table("snapshot_history_rejected", partition_by=())
    merge_legacy_history(
        RawTables(spark, awkward_dir)["publico_layout7"],
        history_table,
        quarantine_table,
    )
    assert collect_sorted_rows(history_table.read(spark)) == migrated_rows
    rejected_df = (
        quarantine_table.read(spark).groupBy("bad_column").agg(collect_set("ref_month"))
    )
    assert {
        bad_column: set(months) for bad_column, months in rejected_df.collect()
    } == {
        "next_due": {202406, 202412},
        "ref_month": {0, -202411, 202413, 20241, 2024110},
    }


def fragmented_table(spark, table):
    """Append six skewed batches to create small files and return the table's sorted rows.

    The January partition gets twenty times as many rows as each other partition.
    """
    month_col = when(col("id") % 22 < 20, "202501").when(col("id") % 22 == 20, "202412")
    for batch_index in range(6):
        ids_df = spark.range(batch_index * 2200, (batch_index + 1) * 2200)
        append_rows(
            table,
            ids_df.withColumns({"noise": expr("md5(string(id))"), "anomes": month_col}),
        )
    return collect_sorted_rows(table.read(spark))


@pytest.mark.parametrize("storage", [Storage(), Storage("csv", "gzip")])
def test_compaction_sizes_files_per_partition_and_preserves_rows(
    spark, warehouse, storage
):
    table = warehouse.table("t", storage=storage)
    expected_rows = fragmented_table(spark, table)
    target_file_bytes = get_partition_usage(spark, table)["202501",].n_bytes // 3
    usage_before = compact_partitions(spark, table, target_file_bytes).before
    assert {usage.n_files for usage in usage_before.values()} == {6}
    file_counts_after = {
        month: usage.n_files
        for (month,), usage in get_partition_usage(spark, table).items()
    }
    assert file_counts_after == {"202501": 3, "202412": 1, None: 1}
    assert collect_sorted_rows(table.read(spark)) == expected_rows
    compacted_files = list_data_files(table.location)
    compact_partitions(spark, table, target_file_bytes)
    assert (
        len(compacted_files) == 5 and list_data_files(table.location) == compacted_files
    )


def test_small_partitions_are_compacted_by_separate_tasks(spark, table):
    append_rows(table, make_df(spark, INITIAL_ROWS))
    compact_partitions(spark, table)
    assert (
        len(
            {
                Path(path).name[: len("part-00000")]
                for path in list_data_files(table.location)
            }
        )
        == 3
    )


def test_unpartitioned_table_is_compacted_into_one_file(spark, warehouse):
    table = warehouse.table("t", partition_by=())
    expected_rows = fragmented_table(spark, table)
    compact_partitions(spark, table)
    assert (
        collect_sorted_rows(table.read(spark)) == expected_rows
        and len(list_data_files(table.location)) == 1
    )


def test_partition_rewrites_reject_storage_format_mismatch(spark, table):
    json_table = replace(table, storage=Storage("json"))
    with pytest.raises(ValueError, match="stored as parquet"):
        compact_partitions(spark, json_table)
    with pytest.raises(ValueError, match="stored as parquet"):
        replace_partitions(json_table, make_df(spark, INITIAL_ROWS))


def test_purge_preserves_sibling_table_and_is_idempotent(spark, warehouse, table):
    sibling_table = warehouse.table("t_2")
    replace_table(sibling_table, make_df(spark, INITIAL_ROWS))
    assert purge_table(spark, table) == PurgeResult(was_registered=True, files_left=0)
    assert purge_table(spark, table) == PurgeResult(was_registered=False, files_left=0)
    assert not table.exists(spark)
    assert collect_sorted_rows(sibling_table.read(spark)) == INITIAL_ROWS


def test_purge_with_wrong_location_deletes_no_files(spark, warehouse, table):
    export(make_df(spark, INITIAL_ROWS), warehouse.folder("foreign"))
    files_before = list_data_files(warehouse.root)
    for location in (warehouse.root, table.location, warehouse.folder("foreign")):
        assert purge_table(
            spark, Table(warehouse.database, "other", location)
        ).files_left
    assert list_data_files(warehouse.root) == files_before


def test_write_to_wrong_location_fails_without_moving_files(spark, warehouse, table):
    export(make_df(spark, INITIAL_ROWS), warehouse.folder("foreign"))
    files_before = list_data_files(warehouse.root)
    for location in (warehouse.root, table.location, warehouse.folder("foreign")):
        with pytest.raises(ValueError, match="not those of other"):
            replace_table(
                Table(warehouse.database, "other", location),
                make_df(spark, INITIAL_ROWS),
            )
    assert list_data_files(warehouse.root) == files_before


def test_purge_preserves_externally_written_file_in_table_partition(spark, table):
    table_files = list_data_files(table.location)
    export(
        make_df(spark, INITIAL_ROWS[:1]),
        table.location,
        partition_by=["anomes"],
        append=True,
    )
    [external_file] = list_data_files(table.location).keys() - table_files.keys()
    purge_table(spark, table)
    assert [Path(path).name for path in list_data_files(table.location)] == [
        Path(external_file).name
    ]
