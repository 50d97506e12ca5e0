"""Source completeness checks: missing months and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    last_day,
    lit,
)

from monthmill.functions.months import MONTH, month_key
from monthmill.jobs.dates import DEFAULT_RUN, MonthlyRun
from monthmill.jobs.raw import RawTables
from monthmill.operators.rows import union_by_name
from monthmill.plans.inputs import compute_input_coverage

# The column that determines a row's month in each source.
MONTH_COLUMNS = {
    "publico_layout7": "ref_month",
    "publico_layout9": MONTH,
    "payments": "paid_at",
    "web_events": "event_ts",
}


def check_source_months(
    spark: SparkSession, data_dir: str, run: MonthlyRun = DEFAULT_RUN
) -> DataFrame:
    """Check each source for missing months over the last year and the open month."""
    raw = RawTables(spark, data_dir)
    sources = {name: (raw[name], column) for name, column in MONTH_COLUMNS.items()}
    return compute_input_coverage(spark, sources, [*run.year, run.shifted(1).reference])


def report_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much data arrives after month end, to decide when a month can be built."""
    raw = RawTables(spark, data_dir)
    return union_by_name(
        [
            _compute_arrival_delays(raw, "payments", "payment_id", "posted_at"),
            _compute_arrival_delays(raw, "web_events", "event_id", "received_at"),
        ]
    )


def _compute_arrival_delays(
    raw: RawTables, source: str, id_col: str, arrival_time_col: str
) -> DataFrame:
    event_time_col = MONTH_COLUMNS[source]
    month_end = last_day(event_time_col)
    delay_days = greatest(datediff(arrival_time_col, month_end), lit(0))
    return (
        raw[source]
        .filter(col(event_time_col).isNotNull())
        .select(id_col, month_end.alias("month_end"), delay_days.alias("delay"))
        .distinct()
        .groupBy(lit(source).alias("source_table"), month_key("month_end").alias(MONTH))
        .agg(
            count("*").alias("n_rows"),
            count_if(col("delay") > 0).alias("n_late"),
            count_if(col("delay") > 7).alias("n_over_7_days"),
            F.max("delay").alias("max_delay_days"),
        )
    )
