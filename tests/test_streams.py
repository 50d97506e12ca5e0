"""Test that streamed tables match a batch build regardless of order, batching and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from monthmill.jobs.definitions import defining_sql
from monthmill.jobs.raw import COLUMNS, RawTables
from monthmill.jobs.streams import feeds
from monthmill.streaming import sinks
from monthmill.streaming.runner import start_stream
from monthmill.tables import catalog
from monthmill.tables.cleanup import purge_table
from tests.compare import assert_matches_sql, list_data_files

FEEDS = {
    "web_events": feeds.append_web_events,
    "payments": feeds.update_payment_months,
    "publico_layout9": feeds.update_current_audiences,
    "build_log": feeds.update_build_states,
}


class LandingFolder:
    """A raw table split randomly into three files, so duplicates arrive in different batches."""

    def __init__(self, spark, data_dir, name, warehouse):
        self.data_dir = data_dir
        self.name = name
        self.warehouse = warehouse
        self.contracts = RawTables(spark, data_dir)["credit_contracts"]
        self.landed = RawTables(spark, warehouse.folder("landing"))
        raw_table = pq.read_table(f"{data_dir}/{name}.parquet")
        shuffled_indices = random.Random(1).sample(
            range(len(raw_table)), len(raw_table)
        )
        self.parts = [raw_table.take(shuffled_indices[start::3]) for start in range(3)]
        Path(self.landed.location(name)).mkdir(parents=True)

    def deliver(self, n_files=1):
        for _ in range(n_files):
            path = f"{self.landed.location(self.name)}/{len(self.parts)}.parquet"
            pq.write_table(self.parts.pop(), path)

    def run(self):
        lookups = [self.contracts] if self.name == "payments" else []
        return FEEDS[self.name](
            self.landed.stream(self.name, 1), *lookups, self.warehouse
        )

    def assert_complete(self):
        assert_matches_sql(self.run(), self.data_dir, defining_sql(FEEDS[self.name]))


def inject_failure_after_write(
    monkeypatch, writer_name, after_write=lambda table: None
):
    """Patch a sink's writer to succeed and then fail the stream before the batch is committed."""
    original_writer = getattr(sinks, writer_name)

    def write_then_fail(table, *args):
        original_writer(table, *args)
        after_write(table)
        raise RuntimeError("stopped")

    monkeypatch.setattr(sinks, writer_name, write_then_fail)


def test_stream_resumes_after_catalog_loss(spark, awkward_dir, warehouse):
    landing = LandingFolder(spark, awkward_dir, "payments", warehouse)
    landing.deliver(2)
    landing.run()
    spark.sql(f"DROP VIEW {warehouse.database}.payment_months")
    for name in ("payment_ledger", "payment_months_changes"):
        assert catalog.unregister_table(spark, f"{warehouse.database}.{name}")
    landing.deliver()
    landing.assert_complete()


@pytest.mark.parametrize("n_stored", [300, 3000])
@pytest.mark.parametrize(
    ("name", "n_tables"), [("publico_layout9", 1), ("payments", 2), ("build_log", 2)]
)
def test_micro_batch_writes_only_changed_rows(
    spark, warehouse, name, n_tables, n_stored
):
    landing_tables = RawTables(spark, warehouse.folder("landing"))
    contracts = spark.range(n_stored).selectExpr(
        "id AS contract_id", "id AS customer_id"
    )
    expr_by_type = {
        "bigint": f"id % {n_stored}",
        "string": "202501",
        "timestamp_ntz": "'2025-01-15'",
    }
    (id_column, _), *other_columns = COLUMNS[name].items()
    column_exprs = [
        f"CAST({expr_by_type.get(dtype, 'NULL')} AS {dtype}) {column}"
        for column, dtype in other_columns
    ]

    def ingest_and_count_written(start, end):
        batch_df = spark.range(start, end, numPartitions=1).selectExpr(
            f"id {id_column}", *column_exprs
        )
        batch_df.write.mode("append").parquet(landing_tables.location(name))
        files_before = list_data_files(warehouse.root)
        FEEDS[name](
            landing_tables.stream(name), *[contracts] * (name == "payments"), warehouse
        )
        files_after = list_data_files(warehouse.root)
        assert files_before.items() <= files_after.items()
        return sum(
            pq.read_metadata(path).num_rows
            for path in files_after.keys() - files_before.keys()
        )

    assert ingest_and_count_written(0, n_stored) == n_stored * n_tables
    assert ingest_and_count_written(n_stored - 50, n_stored + 20) == 20 * n_tables
    if n_stored == 300:
        assert ingest_and_count_written(0, 50) == 0


def test_stream_fails_to_resume_when_target_table_is_missing(
    spark, awkward_dir, warehouse
):
    landing = LandingFolder(spark, awkward_dir, "web_events", warehouse)
    landing.deliver()
    landing.run()
    purge_table(spark, warehouse.table("web_event_log"))
    landing.deliver()
    with pytest.raises(StreamingQueryException, match="is gone"):
        landing.run()


def test_stream_without_input_files_returns_empty_table(spark, awkward_dir, warehouse):
    assert LandingFolder(spark, awkward_dir, "payments", warehouse).run().isEmpty()


def test_running_stream_ingests_new_files(spark, awkward_dir, warehouse):
    landing = LandingFolder(spark, awkward_dir, "build_log", warehouse)
    sink = sinks.DeduplicatingSink(warehouse.table("log"), ["log_id"])
    stream = landing.landed.stream("build_log")
    query = start_stream(
        stream, sink, warehouse.folder("checkpoint"), every="100 milliseconds"
    )
    try:
        staging_path = Path(warehouse.folder("staging.parquet"))
        for index, part in enumerate(landing.parts):
            pq.write_table(part, staging_path)
            staging_path.rename(
                f"{landing.landed.location('build_log')}/{index}.parquet"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert sink.table.read(spark).count() == 300
