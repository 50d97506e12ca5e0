"""Monthly portal usage metrics per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, count, zeroifnull

from monthmill.functions.months import day_bit, in_months
from monthmill.jobs.dates import DEFAULT_RUN, MonthlyRun
from monthmill.jobs.facts import CUSTOMER_MONTH, deduplicate_customer_events
from monthmill.jobs.raw import RawTables
from monthmill.plans.build import TableBuild, build_and_read
from monthmill.plans.queries import OnePass
from monthmill.tables.warehouse import Warehouse

ACTIVITY_COLUMNS = ("event_ts", "visitor_id", "engagement_ms")

COLUMN_COMMENTS = {
    "n_events": "Distinct events in the month",
    "n_visitors": "Distinct browsers that the customer used",
    "active_days": "Dates with at least one event",
    "engagement_ms": "Time spent on pages, in milliseconds",
    "last_event_ts": "The month's latest event, by the device's clock",
    "anomes": "The month of the events, as yyyyMM",
}


def web_activity(events: DataFrame) -> DataFrame:
    """Aggregate events, visitors, active days and engagement per customer and month.

    ``events`` must be deduplicated and include the month and ``ACTIVITY_COLUMNS``. Pre-aggregating
    by visitor, with days as a bitmask, gives exact distinct counts without expanding the events
    once per distinct aggregate.
    """
    visitor_activity = events.groupBy(*CUSTOMER_MONTH, "visitor_id").agg(
        count("*").alias("n_events"),
        bit_or(day_bit("event_ts")).alias("days"),
        F.sum(zeroifnull("engagement_ms")).alias("engagement_ms"),
        F.max("event_ts").alias("last_event_ts"),
    )
    return visitor_activity.groupBy(*CUSTOMER_MONTH).agg(
        F.sum("n_events").alias("n_events"),
        count("visitor_id").alias("n_visitors"),
        bit_count(bit_or("days")).cast("bigint").alias("active_days"),
        F.sum("engagement_ms").alias("engagement_ms"),
        F.max("last_event_ts").alias("last_event_ts"),
    )


def build_web_activity(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run: MonthlyRun = DEFAULT_RUN,
) -> DataFrame:
    """Build the monthly web activity table, inferring its schema from the query result.

    If any of the months has no events, nothing is written and no rows are returned.
    """
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    raw.register(warehouse.database, "web_events")
    table = warehouse.table(
        "web_activity",
        description="Portal use per customer and month",
        comments=COLUMN_COMMENTS,
    )

    def compute_activity(months: list[str]) -> DataFrame:
        events = raw["web_events"].filter(in_months("event_ts", months))
        return web_activity(deduplicate_customer_events(events, *ACTIVITY_COLUMNS))

    inputs = {"web_events": "event_ts"}
    return build_and_read(
        spark, TableBuild(table, OnePass(compute_activity), run.window, inputs=inputs)
    )
