"""Arrears reports: audience transitions, vintage analysis and arrears spells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from monthmill.functions.months import MONTH, index_to_key, key_to_index, month_index
from monthmill.jobs.dates import DEFAULT_RUN, MonthlyRun
from monthmill.jobs.facts import (
    CONTRACT,
    CUSTOMER_MONTH,
    SERIOUS_ARREARS_DAYS,
    classify_audience,
    current_snapshots,
    customer_months,
)
from monthmill.jobs.raw import RawTables
from monthmill.operators.history import (
    MONTH_INDEX,
    calendar_window,
    consecutive_months_id,
    with_month_index,
)


def count_audience_transitions(
    spark: SparkSession, data_dir: str, run: MonthlyRun = DEFAULT_RUN
) -> DataFrame:
    """Count customers and sum their prior balances per month-over-month audience transition.

    Besides the two audiences, a customer can be ``unknown`` (null days past due) or ``absent``.
    """
    snapshots = RawTables(spark, data_dir)["publico_layout9"].filter(
        col(MONTH).isin(run.year)
    )
    # Each customer-month is the end of one transition (lag 0) and the start of the next (lag 1).
    is_start = col("lag") == 1
    transitions = (
        customer_months(snapshots, with_balance=True)
        .withColumn("lag", explode(lit([0, 1])))
        .filter(col(MONTH) != when(is_start, run.year[-1]).otherwise(run.year[0]))
        .withColumn(MONTH, index_to_key(key_to_index(MONTH) + col("lag")))
        .groupBy(*CUSTOMER_MONTH)
        .agg(
            bool_or(is_start).alias("from_present"),
            bool_or(~is_start).alias("to_present"),
            F.max(when(is_start, col("max_days_past_due"))).alias("from_days"),
            F.max(when(~is_start, col("max_days_past_due"))).alias("to_days"),
            F.sum(when(is_start, col("balance_cents")).otherwise(0)).alias(
                "balance_cents"
            ),
        )
    )

    def label_audience(prefix: str) -> Column:
        audience = coalesce(classify_audience(f"{prefix}_days"), lit("unknown"))
        return (
            when(col(f"{prefix}_present"), audience)
            .otherwise("absent")
            .alias(f"{prefix}_audience")
        )

    return transitions.groupBy(MONTH, label_audience("from"), label_audience("to")).agg(
        count("*").alias("n_customers"), F.sum("balance_cents").alias("balance_cents")
    )


def follow_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contracts by vintage and months on book: total, and in serious arrears now or ever."""
    raw = RawTables(spark, data_dir)
    vintages = raw["credit_contracts"].select(
        CONTRACT, month_index("signed_at").alias("vintage")
    )
    in_serious_arrears = col("days_past_due") > SERIOUS_ARREARS_DAYS
    cumulative_window = calendar_window(CONTRACT, Window.unboundedPreceding, 0)
    return (
        _contract_months(raw)
        .join(vintages, CONTRACT)
        .withColumn("months_on_book", col(MONTH_INDEX) - col("vintage"))
        .filter(col("months_on_book") >= 0)
        .withColumn("ever_serious", bool_or(in_serious_arrears).over(cumulative_window))
        .groupBy("vintage", "months_on_book")
        .agg(
            count("*").alias("n_contracts"),
            count_if(in_serious_arrears).alias(f"n_over_{SERIOUS_ARREARS_DAYS}"),
            count_if("ever_serious").alias(f"n_ever_over_{SERIOUS_ARREARS_DAYS}"),
        )
        .withColumn("vintage", index_to_key(col("vintage")))
    )


def find_arrears_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each contract's spells of consecutive months in arrears, with length and max days late.

    A spell is ``cured`` only if the next calendar month's snapshot shows the contract as paid up.
    """
    days_past_due = col("days_past_due")
    return (
        _contract_months(RawTables(spark, data_dir))
        .withColumn(
            "paid_up_next",
            count_if(days_past_due <= 0).over(calendar_window(CONTRACT, 1, 1)) > 0,
        )
        .filter(days_past_due > 0)
        .withColumn("spell", consecutive_months_id(CONTRACT))
        .groupBy(CONTRACT, "spell")
        .agg(
            index_to_key(F.min(MONTH_INDEX)).alias("first_anomes"),
            index_to_key(F.max(MONTH_INDEX)).alias("last_anomes"),
            count("*").alias("n_months"),
            F.max(days_past_due).alias("max_days"),
            bool_or("paid_up_next").alias("cured"),
        )
        .drop("spell")
    )


def _contract_months(raw: RawTables) -> DataFrame:
    return with_month_index(current_snapshots(raw["publico_layout9"], "days_past_due"))
