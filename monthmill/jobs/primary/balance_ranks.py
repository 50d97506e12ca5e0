"""Monthly balance rank and share of the total balance for each customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from monthmill.functions.months import MONTH
from monthmill.jobs.dates import DEFAULT_RUN, MonthlyRun
from monthmill.jobs.facts import CUSTOMER_MONTH, customer_months
from monthmill.jobs.raw import RawTables
from monthmill.plans.build import TableBuild, build_and_read
from monthmill.plans.queries import SqlTemplate
from monthmill.tables.warehouse import Warehouse
from monthmill.tables.writers import replace_table

# A plain rank() would sort a whole month in one task. Instead, count customers per distinct
# balance, in bands of 2^16 cents. One window runs within a band (at most 65,536 distinct balances)
# and another across bands, whose count grows only as the square root of the month's total balance.
# The final join is salted to reduce skew from very common balances, such as zero.
BALANCE_RANKS_SQL = """
WITH customers AS (
    SELECT customer_id, balance_cents, anomes,
           shiftright(balance_cents, 16) AS band,
           pmod(xxhash64(customer_id), 64) AS salt
    FROM customer_balances
    WHERE anomes = :anomes
),
bands AS (
    SELECT band,
           sum(count(*)) OVER (PARTITION BY anomes ORDER BY band DESC) - count(*) AS n_above,
           sum(sum(balance_cents)) OVER (PARTITION BY anomes) AS total_cents
    FROM customers
    GROUP BY anomes, band
),
balances AS (
    SELECT band, balance_cents, salt,
           sum(count(*)) OVER (
               PARTITION BY band ORDER BY balance_cents DESC
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS n_above
    FROM customers
    GROUP BY band, balance_cents, salt
)
SELECT customer_id,
       balance_cents,
       1 + bands.n_above + coalesce(balances.n_above, 0) AS balance_rank,
       try_divide(balance_cents, total_cents) AS balance_share,
       anomes
FROM balances
JOIN bands USING (band)
JOIN customers USING (balance_cents, salt)
"""


def backfill_balance_ranks(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run: MonthlyRun = DEFAULT_RUN,
) -> DataFrame:
    """Backfill a year of customer balance ranks, running one query per month.

    Balances are first materialized in a month-partitioned table, so the raw snapshots are scanned
    once and each of the twelve queries reads only its own partition.
    """
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    snapshots = raw["publico_layout9"].filter(col(MONTH).isin(run.year))
    balances = customer_months(snapshots, with_balance=True)
    replace_table(
        warehouse.table("customer_balances"),
        balances.select(*CUSTOMER_MONTH, "balance_cents"),
    )
    ranks_table = warehouse.table(
        "balance_ranks", description="Customers ranked by balance each month"
    )
    query = SqlTemplate(BALANCE_RANKS_SQL, warehouse.database)
    return build_and_read(spark, TableBuild(ranks_table, query, run.year))
