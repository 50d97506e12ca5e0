"""Web analytics features for the customer portal."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    posexplode_outer,
    when,
    zeroifnull,
)

from monthmill.functions.months import MONTH, month_key
from monthmill.functions.text import parse_strict_bigint
from monthmill.jobs.facts import (
    CONTRACT,
    CUSTOMER,
    CUSTOMER_MONTH,
    deduplicate_customer_events,
)
from monthmill.jobs.features.storage import store_features
from monthmill.jobs.raw import RawTables
from monthmill.operators.lookback import add_lookback_features
from monthmill.operators.sessions import sessionize
from monthmill.tables.warehouse import Warehouse

SESSION_TIMEOUT = timedelta(minutes=30)
TOUCHPOINT_LOOKBACK = timedelta(days=7)


def compute_session_features(events: DataFrame) -> DataFrame:
    """Compute session counts, bounces and durations per customer and month, across all browsers.

    ``events`` must be deduplicated. Each session is attributed entirely to its start month.
    """
    sessions = sessionize(events, CUSTOMER, "event_ts", SESSION_TIMEOUT)
    return sessions.groupBy(CUSTOMER, month_key("started_at").alias(MONTH)).agg(
        count("*").alias("n_sessions"),
        F.sum("n_events").alias("n_events"),
        count_if(col("n_events") == 1).alias("n_bounces"),
        F.sum("duration_us").alias("total_duration_us"),
        F.max("duration_us").alias("max_duration_us"),
    )


def intent_columns() -> list[Column]:
    """Return the minimal raw event projection for :func:`compute_credit_intent_features`."""
    intent_params = F.filter(
        "params", lambda param: param["param_key"].isin("amount", "product")
    )
    return [
        (col("event_name") == "simulation").alias("is_simulation"),
        (col("event_name") == "proposal").alias("is_proposal"),
        (col("device.category") == "mobile").alias("is_mobile"),
        intent_params.alias("params"),
    ]


def compute_credit_intent_features(events: DataFrame) -> DataFrame:
    """Aggregate simulations, proposals, amounts, products and mobile share per customer and month.

    ``events`` must be deduplicated and include the month and :func:`intent_columns`. Each event is
    exploded into one row per amount or product parameter, and only its first row contributes to
    event counts. Pre-aggregating by product counts distinct products without collecting them.
    """
    key = col("param.param_key")
    value = col("param.param_value")
    is_first_row = zeroifnull("position") == 0
    count_conditions = {
        "n_events": is_first_row,
        "n_simulations": is_first_row & col("is_simulation"),
        "n_proposals": is_first_row & col("is_proposal"),
        "n_mobile": is_first_row & col("is_mobile"),
    }
    exploded = events.select("*", posexplode_outer("params").alias("position", "param"))
    product = when(key == "product", value).alias("product")
    per_product = exploded.groupBy(*CUSTOMER_MONTH, product).agg(
        F.max(when(key == "amount", parse_strict_bigint(value))).alias("amount"),
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    return per_product.groupBy(*CUSTOMER_MONTH).agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_events", "n_simulations", "n_proposals")
        ),
        F.max("amount").alias("max_amount"),
        count("product").alias("n_products"),
        (F.sum("n_mobile") / F.sum("n_events")).alias("mobile_share"),
    )


def add_web_touchpoints(contracts: DataFrame, events: DataFrame) -> DataFrame:
    """Add to each contract its customer's event count and last event in the week before signing."""
    touchpoints = add_lookback_features(
        contracts.select(CONTRACT, CUSTOMER, "signed_at"),
        events.select(CUSTOMER, "event_ts", "event_id", "traffic_source"),
        entity=CUSTOMER,
        anchor_time="signed_at",
        event_time="event_ts",
        span=TOUCHPOINT_LOOKBACK,
    )
    return touchpoints.select(
        CONTRACT,
        CUSTOMER,
        col("n_events").alias("n_events_7d"),
        col("last_event.event_id").alias("last_event_id"),
        col("last_event.traffic_source").alias("last_traffic_source"),
        month_key("signed_at").alias(MONTH),
    )


def build_session_features(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the monthly table of each customer's portal session counts, durations and bounces."""
    events = RawTables(spark, data_dir)["web_events"].select(
        "event_id", CUSTOMER, "event_ts"
    )
    return store_features(
        compute_session_features(events.distinct()), warehouse, "web_sessions"
    )


def build_intent_features(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the monthly table of each customer's credit intent features."""
    events = deduplicate_customer_events(
        RawTables(spark, data_dir)["web_events"], *intent_columns()
    )
    return store_features(
        compute_credit_intent_features(events), warehouse, "web_intent"
    )


def build_contract_web_touch(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the table of each contract's web touchpoints in the week before signing."""
    raw = RawTables(spark, data_dir)
    features = add_web_touchpoints(raw["credit_contracts"], raw["web_events"]).drop(
        CUSTOMER
    )
    return store_features(features, warehouse, "contract_web_touch")
