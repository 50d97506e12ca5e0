"""Approximate distinct visitor counts for the portal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from monthmill.functions.months import MONTH, index_to_key, month_index
from monthmill.jobs.raw import RawTables
from monthmill.operators.history import MONTH_INDEX, calendar_window

# A sketch with 2^14 buckets uses at most 16 kB and has a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per event type, monthly and over a trailing three-month window.

    Only HyperLogLog sketches are shuffled, and the trailing estimate merges the monthly sketches,
    so the raw events are scanned once and never shuffled.
    """
    events = RawTables(spark, data_dir)["web_events"].filter(
        col("event_ts").isNotNull()
    )
    monthly_sketches = events.groupBy(
        month_index("event_ts").alias(MONTH_INDEX), "event_name"
    ).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64("visitor_id"), SKETCH_BITS).alias("sketch"),
    )
    trailing_sketch = hll_union_agg("sketch").over(calendar_window("event_name", -2, 0))
    return monthly_sketches.select(
        index_to_key(col(MONTH_INDEX)).alias(MONTH),
        "event_name",
        "n_rows",
        hll_sketch_estimate("sketch").alias("visitors"),
        hll_sketch_estimate(trailing_sketch).alias("visitors_3m"),
    )
