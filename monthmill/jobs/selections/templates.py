"""SQL queries and parameterised templates that run against a named database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthmill.jobs.dates import DEFAULT_RUN, MonthlyRun
from monthmill.jobs.raw import RawTables
from monthmill.plans.queries import SqlTemplate, run_sql, select_periods
from monthmill.tables.warehouse import Warehouse

FAMILY_RANKING_SQL = """
WITH per_contract AS (
    SELECT contract_id,
           trunc(paid_at, 'MONTH') AS paid_month,
           count(*) AS n_payments,
           coalesce(sum(CAST(amount * 100 AS BIGINT)), 0) AS paid_cents
    FROM (SELECT DISTINCT payment_id, contract_id, paid_at, amount FROM payments)
    GROUP BY ALL
)
SELECT date_format(paid_month, 'yyyyMM') AS anomes,
       coalesce(product_family, 'unknown') AS product_family,
       sum(n_payments) AS n_payments,
       count(DISTINCT customer_id) AS n_customers,
       sum(paid_cents) AS paid_cents,
       rank() OVER (PARTITION BY paid_month ORDER BY sum(paid_cents) DESC) AS family_rank
FROM per_contract
LEFT JOIN credit_contracts USING (contract_id)
LEFT JOIN credit_products USING (product_code)
GROUP BY paid_month, coalesce(product_family, 'unknown')
"""

PAYMENTS_BY_METHOD_SQL = """
SELECT payment_id, contract_id, paid_at, amount
FROM payments
WHERE paid_at >= :period_start AND paid_at < :period_end AND pay_method = :pay_method
"""

CHANNEL_PAYMENTS_SQL = """
WITH known AS (
    SELECT DISTINCT payment_id, contract_id, amount
    FROM payments
    WHERE due_date >= :period_start AND due_date < :period_end AND posted_at < :process_end
),
per_contract AS (
    SELECT contract_id, count(*) AS n_payments, sum(CAST(amount * 100 AS BIGINT)) AS paid_cents
    FROM known
    GROUP BY contract_id
)
SELECT customer_id,
       :anomes AS anomes,
       sum(n_payments) AS n_payments,
       coalesce(sum(paid_cents), 0) AS paid_cents,
       :process_date AS process_date
FROM per_contract
JOIN credit_contracts USING (contract_id)
WHERE channel = :channel
GROUP BY customer_id
"""


def rank_product_families(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rank product families by amount paid within each month, using a plain SELECT."""
    database = (warehouse or Warehouse.scratch(spark)).database
    RawTables(spark, data_dir).register(
        database, "payments", "credit_contracts", "credit_products"
    )
    return run_sql(spark, FAMILY_RANKING_SQL, database)


def select_payments_by_method(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run: MonthlyRun = DEFAULT_RUN,
) -> DataFrame:
    """Select payments for periods with a composite key of month and payment method."""
    database = (warehouse or Warehouse.scratch(spark)).database
    RawTables(spark, data_dir).register(database, "payments")
    periods = [
        {"anomes": run.process, "pay_method": "slip"},
        {"anomes": run.reference, "pay_method": "slip"},
        {"anomes": run.reference, "pay_method": "debit"},
    ]
    return select_periods(
        spark, SqlTemplate(PAYMENTS_BY_METHOD_SQL, database), periods, "pay"
    )


def select_channel_payments(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run: MonthlyRun = DEFAULT_RUN,
    channel: str = "dealer's desk",
) -> DataFrame:
    """Sum a sales channel's payments by customer and due month, as of the process month's end."""
    database = (warehouse or Warehouse.scratch(spark)).database
    RawTables(spark, data_dir).register(database, "payments", "credit_contracts")
    template = SqlTemplate(
        CHANNEL_PAYMENTS_SQL, database, {"channel": channel}, run.dates
    )
    return select_periods(spark, template, run.window, "channel_payments").drop(
        "period_id"
    )
