"""Measure how well the current rating and each candidate feature predict future arrears."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from monthmill.functions.months import MONTH
from monthmill.jobs.dates import DEFAULT_RUN, MonthlyRun
from monthmill.jobs.facts import (
    CONTRACT,
    SERIOUS_ARREARS_DAYS,
    classify_audience,
    current_snapshots,
)
from monthmill.jobs.features.arrears import TARGET_HORIZON
from monthmill.jobs.raw import RawTables
from monthmill.operators.history import calendar_window, with_month_index
from monthmill.operators.separation import information_value, compute_auc_ks

# Ordered from best to worst, which matches their lexicographic order.
RATINGS = ("A", "B", "C", "D", "E")


def backtest_rating(
    spark: SparkSession, data_dir: str, run: MonthlyRun = DEFAULT_RUN
) -> DataFrame:
    """Measure, per month and audience, how well the rating ranks contracts by future arrears.

    A contract is labelled bad if it is over 30 days past due in any of the next three months, and
    good only if all three were observed. The AUC and KS statistic are the baseline for new models.
    """
    days_past_due = col("days_past_due")
    outcome_window = calendar_window(CONTRACT, 1, TARGET_HORIZON)
    is_bad = when(
        F.max(days_past_due).over(outcome_window) > SERIOUS_ARREARS_DAYS, True
    ).when(count(days_past_due).over(outcome_window) == TARGET_HORIZON, False)
    labelled_df = (
        _contract_months(RawTables(spark, data_dir), run.year, "rating")
        .withColumns({"is_bad": is_bad, "audience": classify_audience("days_past_due")})
        .filter(
            col(MONTH).isin(run.year[:-TARGET_HORIZON]) & col("rating").isin(*RATINGS)
        )
        .dropna(subset=["is_bad", "audience"])
    )
    return compute_auc_ks(
        labelled_df, [MONTH, "audience"], grade="rating", is_bad="is_bad"
    )


def screen_features(
    spark: SparkSession, data_dir: str, run: MonthlyRun = DEFAULT_RUN
) -> DataFrame:
    """Compute the information value of binned candidate features for next month's serious arrears.

    Uses the contract-months in the run's year whose following month is complete and observed.
    """
    raw = RawTables(spark, data_dir)
    months = run.year[:-1]
    next_days_past_due = F.max("days_past_due").over(calendar_window(CONTRACT, 1, 1))
    contract_terms = raw["credit_contracts"].select(
        CONTRACT, "principal", "term_months", "channel"
    )
    labelled_df = (
        _contract_months(raw, months, "rating", "product_code", "balance")
        .withColumn("is_bad", next_days_past_due > SERIOUS_ARREARS_DAYS)
        .dropna(subset="is_bad")
        .join(contract_terms, CONTRACT, "left")
    )
    return information_value(
        labelled_df,
        categories=["rating", "product_code", "channel"],
        numbers=["days_past_due", "balance", "principal", "term_months"],
        is_bad="is_bad",
    )


def _contract_months(raw: RawTables, months: list[str], *columns: str) -> DataFrame:
    snapshots = raw["publico_layout9"].filter(col(MONTH).isin(months))
    return with_month_index(current_snapshots(snapshots, "days_past_due", *columns))
