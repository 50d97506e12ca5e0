"""Predict the probability that a customer moves to the other audience next month.

Both models train on months whose labels are known as of the process month, then score the
process month. Source rows for later months are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asinh,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    nullif,
    try_divide,
)

from monthmill.functions.months import MONTH, in_months
from monthmill.functions.units import total_cents
from monthmill.jobs.dates import DEFAULT_RUN, MonthlyRun
from monthmill.jobs.facts import (
    CUSTOMER,
    CUSTOMER_MONTH,
    IN_ARREARS,
    PAID_UP,
    SERIOUS_ARREARS_DAYS,
    classify_audience,
    current_snapshots,
    deduplicate_customer_events,
)
from monthmill.jobs.features.arrears import LONG_WINDOW
from monthmill.jobs.features.payments import (
    deduplicate_payments,
    compute_payment_features,
)
from monthmill.jobs.raw import RawTables
from monthmill.operators.classifier import fit_logistic
from monthmill.operators.history import MONTH_INDEX, calendar_window, with_month_index
from monthmill.plans.abt import base_table_build
from monthmill.plans.audiences import audience_table_name
from monthmill.plans.build import TableBuild
from monthmill.plans.model import build_all
from monthmill.plans.queries import OnePass
from monthmill.tables.table import Table
from monthmill.tables.warehouse import Warehouse
from monthmill.tables.writers import replace_table

# Ratings in the current system, ordered from best to worst.
RATINGS = ["A", "B", "C", "D", "E"]

PREDICTIVE_EVENT_TYPES = ("renegotiation_view", "bill_download", "simulation")


def score_arrears_risk(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run: MonthlyRun = DEFAULT_RUN,
) -> DataFrame:
    """Score each paid-up customer's risk of being in arrears in the reference month."""
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    return score_audience(raw, warehouse, run, PAID_UP)


def score_cure_chance(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run: MonthlyRun = DEFAULT_RUN,
) -> DataFrame:
    """Score each delinquent customer's probability of being paid up in the reference month."""
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    return score_audience(raw, warehouse, run, IN_ARREARS)


def score_audience(
    raw: RawTables, warehouse: Warehouse, run: MonthlyRun, audience: str
) -> DataFrame:
    """Build an audience's base table, fit an audience transition model, and write the scores."""
    observed_months = [month for month in run.year if month <= run.process]
    base_table = _build_base_table(raw, warehouse, observed_months, audience)
    features = _scaled_feature_columns()
    features_df = base_table.read(raw.spark).withColumns(features)
    model = fit_logistic(
        features_df.filter(col(MONTH) < run.process), list(features), "outcome"
    )
    scores = features_df.filter(col(MONTH) == run.process).select(
        *CUSTOMER_MONTH, model.probability().alias("score")
    )
    table = warehouse.table(audience_table_name("scores", audience))
    return replace_table(table, scores).select(*scores.columns)


def _build_base_table(
    raw: RawTables, warehouse: Warehouse, observed_months: list[str], audience: str
) -> Table:
    def build_population(months: list[str]) -> DataFrame:
        return _build_audience_months(
            raw["publico_layout9"].filter(col(MONTH).isin(months)), audience
        )

    def build_payment_features(months: list[str]) -> DataFrame:
        payments = raw["payments"].filter(in_months("paid_at", months))
        return compute_payment_features(
            deduplicate_payments(payments), raw["credit_contracts"], payments
        )

    def build_web_features(months: list[str]) -> DataFrame:
        events = raw["web_events"].filter(in_months("event_ts", months))
        counts_by_type = (
            count_if(col("event_name") == name).alias(name)
            for name in PREDICTIVE_EVENT_TYPES
        )
        grouped_events = deduplicate_customer_events(events, "event_name").groupBy(
            *CUSTOMER_MONTH
        )
        return grouped_events.agg(count("*").alias("n_events"), *counts_by_type)

    def get_table(name: str) -> Table:
        return warehouse.table(audience_table_name(f"scoring_{name}", audience))

    population = TableBuild(
        get_table("publico"), OnePass(build_population), observed_months
    )
    pay = TableBuild(get_table("pay"), OnePass(build_payment_features), observed_months)
    web = TableBuild(get_table("web"), OnePass(build_web_features), observed_months)
    abt = base_table_build(
        get_table("abt"), population, {"pay": pay, "web": web}, [CUSTOMER]
    )
    build_all(raw.spark, [population, pay, web, abt])
    return abt.table


def _build_audience_months(snapshots: DataFrame, audience: str) -> DataFrame:
    """Return the audience's customer-months with contract features and next month's outcome."""
    rating_rank = nullif(array_position(lit(RATINGS), col("rating")), lit(0))
    population = (
        current_snapshots(snapshots, CUSTOMER, "days_past_due", "balance", "rating")
        .filter(col(CUSTOMER).isNotNull())
        .groupBy(*CUSTOMER_MONTH)
        .agg(
            count("*").alias("n_contracts"),
            count_if(col("days_past_due") > 0).alias("n_late_contracts"),
            F.max("days_past_due").alias("days"),
            total_cents("balance").alias("balance_cents"),
            avg(rating_rank).alias("mean_grade"),
        )
    )
    lookback_window = calendar_window(CUSTOMER, 1 - LONG_WINDOW, -1)
    windowed_df = with_month_index(population).withColumns(
        {
            "earlier_grade": avg("mean_grade").over(lookback_window),
            "earlier_late_share": avg((col("days") > 0).cast("int")).over(
                lookback_window
            ),
            "next_days": F.max("days").over(calendar_window(CUSTOMER, 1, 1)),
        }
    )
    return (
        windowed_df.filter(classify_audience("days") == audience)
        .withColumn("outcome", (classify_audience("next_days") != audience).cast("int"))
        .drop(MONTH_INDEX, "next_days")
    )


def _scaled_feature_columns() -> dict[str, Column]:
    """Return feature expressions scaled to suit a linear model and limit the effect of outliers."""
    log_scaled_columns = (
        "n_contracts",
        "n_late_contracts",
        "days",
        "balance_cents",
        "pay_n_paid",
        "pay_n_reversals",
        "web_n_events",
        *(f"web_{name}" for name in PREDICTIVE_EVENT_TYPES),
    )
    return {
        f"log_{name}": log1p(greatest(name, lit(0))) for name in log_scaled_columns
    } | {
        "mean_grade": col("mean_grade"),
        "earlier_grade": coalesce("earlier_grade", "mean_grade"),
        "earlier_late_share": col("earlier_late_share"),
        "is_serious": (col("days") > SERIOUS_ARREARS_DAYS).cast("int"),
        "paid_late_share": try_divide("pay_n_late", "pay_n_paid"),
        "usual_delay": asinh("pay_mean_delay_days"),
    }
