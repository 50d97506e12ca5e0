"""Per-entity event aggregates over a fixed lookback window before each anchor timestamp."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from monthmill.functions.units import MICROSECOND, timestamp_ntz_to_micros, time_bucket
from monthmill.operators.rows import union_by_name
from monthmill.operators.skew import join_lookup
from monthmill.session import ScratchStorage, materialize

# Running totals are computed within time buckets, then across them. One-minute buckets limit the
# first window to a minute's distinct timestamps and the second to 525,600 rows per entity per year.
_TIME_BUCKET_WIDTH = timedelta(minutes=1)


def add_lookback_features(
    anchors: DataFrame,
    events: DataFrame,
    entity: str,
    anchor_time: str,
    event_time: str,
    span: timedelta,
) -> DataFrame:
    """Add ``n_events`` and ``last_event`` over ``[anchor_time - span, anchor_time)`` to anchors.

    Identical event rows are deduplicated. ``last_event`` is a struct of the remaining event columns,
    which also break timestamp ties in column order; it is null if the window has no events.

    A range join would pair each of an entity's anchors with every nearby event. Instead, this
    computes a running event count per entity and takes the difference between the counts at the two
    window boundaries, so the cost is linear in the number of anchors plus events.
    """
    span_us = span // MICROSECOND
    anchors = anchors.withColumn("_end", timestamp_ntz_to_micros(anchor_time))
    window_ends = anchors.select(entity, "_end").dropna().distinct()
    probes = window_ends.withColumn(
        "_at", explode(array(col("_end") - span_us, "_end"))
    )

    payload_cols = [name for name in events.columns if name not in (entity, event_time)]
    timestamped_events = events.select(
        entity, timestamp_ntz_to_micros(event_time).alias("_at"), *payload_cols
    )
    with ScratchStorage() as scratch:
        event_stats = (
            _filter_events_near_probes(
                timestamped_events, probes, entity, span, scratch
            )
            .distinct()
            .groupBy(entity, "_at")
            .agg(
                count("*").alias("_n"),
                F.max(struct("_at", *payload_cols)).alias("_last"),
            )
        )
        running_totals = _running_totals_before_probes(
            scratch.store(union_by_name([probes, event_stats])), entity
        )
        is_window_end = col("_at") == col("_end")
        window_stats = running_totals.groupBy(entity, "_end").agg(
            F.sum(when(is_window_end, col("_n")).otherwise(-col("_n"))).alias(
                "n_events"
            ),
            F.max("_last").dropFields("_at").alias("last_event"),
        )
        features = materialize(window_stats.filter(col("n_events") > 0))
    joined_df = join_lookup(
        anchors, features, [entity, "_end"], spark_partition_id(), how="left"
    )
    return joined_df.fillna({"n_events": 0}).drop("_end")


def _filter_events_near_probes(
    events: DataFrame,
    probes: DataFrame,
    entity: str,
    span: timedelta,
    scratch: ScratchStorage,
) -> DataFrame:
    """Prune events to the ``span``-wide time buckets that contain a window boundary.

    Every lookback window lies within the buckets of its two boundaries. Hot buckets are salted by
    input partition, which also distributes duplicates of a single event.
    """
    bucket = time_bucket(col("_at"), span).alias("_slot")
    probe_buckets = scratch.store(probes.select(entity, bucket).distinct())
    bucketed_df = events.filter(col(entity).isNotNull()).select("*", bucket)
    matched_df = join_lookup(
        bucketed_df, probe_buckets, [entity, "_slot"], spark_partition_id(), how="semi"
    )
    return matched_df.drop("_slot")


def _running_totals_before_probes(timeline: DataFrame, entity: str) -> DataFrame:
    """Return the event count and latest event strictly before each probe timestamp."""
    bucketed_df = timeline.withColumn(
        "_slot", time_bucket(col("_at"), _TIME_BUCKET_WIDTH)
    )
    is_probe = col("_end").isNotNull()

    bucket_window = Window.partitionBy(entity, "_slot").orderBy("_at", is_probe.desc())
    local_totals = bucketed_df.withColumns(
        {
            "_n": F.sum("_n").over(bucket_window),
            "_last": F.max("_last").over(bucket_window),
        }
    ).filter(is_probe)

    preceding_window = (
        Window.partitionBy(entity)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = bucketed_df.groupBy(entity, "_slot").agg(
        F.sum(F.sum("_n")).over(preceding_window).alias("_n_earlier"),
        F.max(F.max("_last")).over(preceding_window).alias("_last_earlier"),
        bool_or(is_probe).alias("_probed"),
    )
    return local_totals.join(
        preceding_totals.filter("_probed"), [entity, "_slot"]
    ).select(
        entity,
        "_end",
        "_at",
        (zeroifnull("_n") + zeroifnull("_n_earlier")).alias("_n"),
        coalesce("_last", "_last_earlier").alias("_last"),
    )
