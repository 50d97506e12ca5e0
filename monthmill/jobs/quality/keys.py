"""Join key checks for the sources: uniqueness, referential integrity and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from monthmill.functions.months import MONTH, in_months, month_key
from monthmill.jobs.dates import DEFAULT_RUN, MonthlyRun
from monthmill.jobs.facts import CONTRACT, CONTRACT_MONTH, CUSTOMER, join_customer_id
from monthmill.jobs.raw import RawTables
from monthmill.operators.keys import (
    count_orphan_references,
    compute_key_coverage,
    find_duplicate_keys,
)
from monthmill.operators.rows import create_literal_df, union_by_name

# Maps each parent key to the foreign key columns that reference it.
FOREIGN_KEYS = {
    "credit_contracts.contract_id": (
        "publico_layout7.contract_no",
        "publico_layout9.contract_id",
        "payments.contract_id",
    ),
    "customer_versions.customer_id": (
        "publico_layout9.customer_id",
        "credit_contracts.customer_id",
        "web_events.customer_id",
    ),
    "credit_products.product_code": ("credit_contracts.product_code",),
}


def find_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (entity, month) keys that would cause join fan-out unless deduplicated.

    ``n_versions`` is 1 if a key's rows are copies of one record, and higher if they differ.
    """
    raw = RawTables(spark, data_dir)

    def find_duplicates(
        source: str, id_col: str, entity_col: str, month: Column
    ) -> DataFrame:
        keys = raw[source].select(
            id_col, col(entity_col).alias("entity_id"), month.alias(MONTH)
        )
        duplicates = find_duplicate_keys(keys, ["entity_id", MONTH], identity=[id_col])
        return duplicates.select(lit(source).alias("source_table"), "*")

    return union_by_name(
        [
            find_duplicates(
                "publico_layout7",
                "row_id",
                "contract_no",
                col("ref_month").cast("string"),
            ),
            find_duplicates("publico_layout9", "snapshot_id", CONTRACT, col(MONTH)),
            find_duplicates(
                "customer_versions", "version_id", CUSTOMER, month_key("valid_from")
            ),
        ]
    )


def count_dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned foreign key references, whose rows would be dropped by an inner join."""
    raw = RawTables(spark, data_dir)

    def select_column(qualified_column: str) -> DataFrame:
        table, column = qualified_column.split(".")
        return raw[table].select(column)

    return union_by_name(
        count_orphan_references(
            {fk: select_column(fk) for fk in foreign_keys}, select_column(parent_key)
        )
        for parent_key, foreign_keys in FOREIGN_KEYS.items()
    )


def report_feature_coverage(
    spark: SparkSession, data_dir: str, run: MonthlyRun = DEFAULT_RUN
) -> DataFrame:
    """Report each feature source's monthly population coverage and unmatched keys."""
    raw = RawTables(spark, data_dir)

    def load_with_month(source: str, timestamp_col: str) -> DataFrame:
        return (
            raw[source]
            .filter(in_months(timestamp_col, run.year))
            .withColumn(MONTH, month_key(timestamp_col))
        )

    payment_keys = (
        load_with_month("payments", "paid_at").select(*CONTRACT_MONTH).distinct()
    )
    features = {
        "pay": join_customer_id(payment_keys, raw["credit_contracts"]),
        "web": load_with_month("web_events", "event_ts"),
        "signed": load_with_month("credit_contracts", "signed_at"),
    }
    population = raw["publico_layout9"].filter(col(MONTH).isin(run.year))
    months = create_literal_df(
        spark, ({MONTH: month} for month in run.year), f"{MONTH} string"
    )
    return compute_key_coverage(population, features, CUSTOMER, months)
