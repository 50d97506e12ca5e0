"""Per-entity event sessionization based on inactivity gaps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lag

from monthmill.functions.units import MICROSECOND, timestamp_ntz_to_micros, time_bucket


def sessionize(
    events: DataFrame, entity: str, time_col: str, max_gap: timedelta
) -> DataFrame:
    """Return one row per session: ``started_at``, ``ended_at``, ``n_events`` and ``duration_us``.

    A gap strictly longer than ``max_gap`` starts a new session. Events with a null entity or
    timestamp are dropped.

    Events are pre-aggregated into time buckets of width ``max_gap``, since a bucket cannot span two
    sessions. The window then sorts buckets instead of events: at most 17,520 per entity per year
    for a 30-minute gap, regardless of event volume.
    """
    buckets = (
        events.dropna(subset=[entity, time_col])
        .groupBy(
            entity,
            time_bucket(timestamp_ntz_to_micros(time_col), max_gap).alias("slot"),
        )
        .agg(
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
            count("*").alias("n"),
        )
    )
    entity_window = Window.partitionBy(entity).orderBy("slot")
    gap_us = timestamp_ntz_to_micros("first") - lag(
        timestamp_ntz_to_micros("last")
    ).over(entity_window)
    return (
        buckets.withColumn("opens", gap_us > max_gap // MICROSECOND)
        .withColumn("session", count_if("opens").over(entity_window))
        .groupBy(entity, "session")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("n").alias("n_events"),
        )
        .withColumn(
            "duration_us",
            timestamp_ntz_to_micros("ended_at") - timestamp_ntz_to_micros("started_at"),
        )
        .drop("session")
    )
