"""Test the query plan properties that let jobs scale to large and skewed tables."""

import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import day, hour, lit, spark_partition_id

from monthmill import SqlTemplate, jobs
from monthmill.jobs.facts import (
    deduplicate_customer_events,
    partition_events_by_customer_hour,
    join_customer_id_salted,
)
from monthmill.operators.graphs import (
    connected_components,
    reachable_pairs,
    trace_roots,
)
from monthmill.operators.lookback import _filter_events_near_probes
from monthmill.operators.skew import join_lookup, with_group_totals
from monthmill.plans.abt import FeatureJoin
from monthmill.plans.inputs import find_missing_months
from monthmill.plans.queries import select_periods
from monthmill.session import ScratchStorage
from monthmill.sources.files import export
from monthmill.tables.merge import insert_missing, read_partitions, upsert
from monthmill.tables.writers import replace_table
from tests.compare import list_data_files, list_month_files, collect_sorted_rows

UNSCALABLE_OPERATOR_PATTERN = (
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow|Limit|Sample"
)


@pytest.fixture
def large(configure):
    """Disable automatic broadcast joins and partition coalescing to simulate large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the query plan of every DataFrame written during the test."""
    plans = []

    def record_write(df):
        plans.append(get_query_plan(df))
        return DataFrameWriter(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(record_write))
    return plans


def get_query_plan(df):
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def largest_task_share(df):
    partition_sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("name", jobs.__all__)
def test_jobs_avoid_cross_joins_python_udfs_and_unpartitioned_windows(
    spark, awkward_dir, written_plans, name
):
    result_df = getattr(jobs, name)(spark, awkward_dir)
    for plan in (*written_plans, get_query_plan(result_df)):
        assert not re.search(UNSCALABLE_OPERATOR_PATTERN, plan)
        assert not ("Window" in plan and "SinglePartition" in plan)


def test_month_filters_are_pushed_down_and_columns_are_pruned(spark, sample_dir):
    plan = get_query_plan(jobs.select_trailing_events(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(event_ts,2024-11-01T00:00), LessThan(event_ts,2025-02-01T"
        in plan
    )
    assert "page_url" not in plan and "Exchange" not in plan


def test_templates_and_merges_prune_partitions(spark, warehouse):
    table = warehouse.table("t")
    replace_table(
        table, spark.range(3).selectExpr("id", "string(202501 + id) AS anomes")
    )
    template = SqlTemplate(
        "SELECT id FROM t WHERE anomes = :anomes", warehouse.database
    )
    for df in (
        select_periods(spark, template, [202502], "t"),
        read_partitions(spark, table, [("202502",)]),
    ):
        assert re.search(r"PartitionFilters: .*anomes#\d+ = 202502", get_query_plan(df))


def test_base_table_scans_and_shuffles_each_input_once(spark, warehouse, large):
    table = warehouse.table("t")
    replace_table(
        table, spark.range(3).selectExpr("id", "id AS x", "'202501' AS anomes")
    )
    join = FeatureJoin(table, {f"f{i}": table for i in range(8)}, ["id"])
    plan = get_query_plan(select_periods(spark, join, [202412, 202501], "abt"))
    assert (
        plan.count("Arguments: hashpartitioning") == plan.count("PartitionFilters") == 9
    )


def test_large_month_partition_is_written_by_multiple_tasks(
    spark, warehouse, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    table = warehouse.table("t")
    ids = spark.range(200_000, numPartitions=16)
    replace_table(
        table, ids.selectExpr("id", "if(id % 1000 = 0, '202412', '202501') AS anomes")
    )
    assert len(list_month_files(table, 202412)) == 1
    assert len(list_month_files(table, 202501)) > 4


def test_export_splits_large_partition_into_multiple_files(spark, warehouse, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "5m"})
    export(spark.range(9_000_000, numPartitions=1), warehouse.folder("out"))
    assert len(list_data_files(warehouse.folder("out"))) > 4


def test_wide_table_scans_each_large_source_once(spark, awkward_dir, written_plans):
    jobs.build_wide_base_table(spark, awkward_dir)
    for name in ("web_events", "payments", "publico_layout7", "publico_layout9"):
        assert "".join(written_plans).count(f"/{name}.parquet]") == 1


def test_wide_table_shuffles_sources_once_and_skips_rebalance_on_write(
    spark, awkward_dir, written_plans
):
    jobs.build_wide_base_table(spark, awkward_dir)
    assert not any("REBALANCE" in plan for plan in written_plans)
    for name in ("web_events", "payments", "publico_layout9"):
        (plan,) = (plan for plan in written_plans if f"/{name}.parquet]" in plan)
        assert plan.count("Arguments: hashpartitioning") == 1


@pytest.mark.parametrize(
    "job", [jobs.build_payment_features, jobs.build_recency_features]
)
def test_payments_are_not_shuffled_by_contract_id(
    spark, awkward_dir, written_plans, job
):
    job(spark, awkward_dir)
    (plan,) = written_plans
    assert "hashpartitioning(contract_id" not in plan


def test_write_without_rebalance_creates_one_file_per_task_and_month(spark, warehouse):
    table = warehouse.table("t", rebalance=False)
    ids = spark.range(60, numPartitions=3)
    df = ids.selectExpr("id", "string(202501 + id % 2) AS anomes")
    assert collect_sorted_rows(replace_table(table, df)) == collect_sorted_rows(df)
    assert (
        len(list_month_files(table, 202501))
        == len(list_month_files(table, 202502))
        == 3
    )


def test_customer_hour_partitioning_colocates_events_without_skew(spark, large):
    events = spark.range(8_000, numPartitions=4).selectExpr(
        "id AS event_id",
        "if(id % 2 = 0, 7, nullif(id % 50, 1)) AS customer_id",
        "timestampadd(MINUTE, nullif(id, 3), TIMESTAMP_NTZ '2025-01-29') AS event_ts",
    )
    deduped_df = partition_events_by_customer_hour(events.union(events), "event_ts")
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        deduplicate_customer_events(events, "event_ts")
    )
    customer_hours = deduped_df.select("customer_id", day("event_ts"), hour("event_ts"))
    assignments = set(
        collect_sorted_rows(customer_hours.withColumn("task", spark_partition_id()))
    )
    assert len(assignments) == len({row[:-1] for row in assignments})
    assert largest_task_share(deduped_df) < 0.25


def test_salted_customer_join_distributes_skewed_contract(spark, large):
    ids = spark.range(20_000, numPartitions=64)
    payments = ids.selectExpr("if(id % 2 = 0, 7, nullif(id, 1)) AS contract_id", "id")
    contracts = spark.range(15_000).selectExpr(
        "id % 14990 AS contract_id", "id AS customer_id"
    )
    joined_df = join_customer_id_salted(payments, contracts)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        payments.join(contracts, "contract_id")
    )
    assert largest_task_share(joined_df) < 0.25


def test_find_missing_months_avoids_full_scan(spark):
    month_expr = "if(id < 5000, 202411 + id % 2, raise_error('read too far')) AS anomes"
    df = spark.range(10**9, numPartitions=4).selectExpr(month_expr)
    assert find_missing_months(df, "anomes", ["202411", "202412"]) == []


@pytest.mark.parametrize(
    "follow",
    [
        connected_components,
        reachable_pairs,
        lambda edges_df: trace_roots(edges_df, "a", "b"),
    ],
)
def test_graph_operators_clean_up_intermediate_results(spark, follow):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(checkpoint_dir.glob("stage_*"))
    assert follow(spark.range(12).selectExpr("id AS a", "id + 1 AS b")).count() >= 12
    assert len(set(checkpoint_dir.glob("stage_*")) - dirs_before) == 1


def test_small_batch_merge_uses_broadcast_joins(
    spark, warehouse, configure, written_plans
):
    def make_versioned_df(ids, version):
        return ids.selectExpr(
            "id", f"{version} AS version", "if(id % 2 = 0, NULL, 'a') AS anomes"
        )

    table = warehouse.table("t")
    replace_table(table, make_versioned_df(spark.range(50_000), 2))
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    upsert(
        table,
        make_versioned_df(spark.range(-2, 4), "if(id < 2, 3, 1)"),
        ["id", "anomes"],
        ["version"],
    )
    insert_missing(table, make_versioned_df(spark.range(-3, 9), 4), ["id"])
    _, changes_plan, rewrite_plan, insert_plan = written_plans
    assert all(
        "BroadcastHashJoin LeftSemi" in plan for plan in (changes_plan, insert_plan)
    )
    assert (
        "BroadcastHashJoin LeftAnti" in rewrite_plan
        and "LessThanOrEqual(id,8)" in insert_plan
    )
    assert collect_sorted_rows(table.read(spark).groupBy("version").count()) == [
        (2, 49_998),
        (3, 4),
        (4, 1),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_lookup_join_distributes_skewed_key(spark, large, how):
    df = spark.range(20_000).selectExpr("id", "if(id % 2 = 0, 7, nullif(id, 1)) AS key")
    lookup = spark.range(15_000).selectExpr("int(id) AS key", "-id AS value")
    joined_df = join_lookup(df, lookup, "key", member="id", how=how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup, "key", how)
    )
    assert largest_task_share(joined_df) < 0.2


def test_lookback_event_filter_splits_skewed_partition(spark, large, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.shuffle.partitions": "48",
        }
    )
    ids = spark.range(300_000, numPartitions=16)
    events = ids.selectExpr("if(id % 3 = 0, 7, id) AS who", "id AS _at")
    filtered_df = _filter_events_near_probes(
        events, events, "who", timedelta(days=7), ScratchStorage()
    )
    assert largest_task_share(filtered_df) < 0.1


def test_group_totals_distribute_single_group_across_tasks(spark, large):
    df = spark.range(20_000).selectExpr("id", "id div 20000 AS g")
    totals = with_group_totals(df, "g", "id", {"n": (F.sum, lit(1))})
    assert largest_task_share(totals.where("n = 20000")) < 0.2
