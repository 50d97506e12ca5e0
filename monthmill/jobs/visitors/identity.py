"""Identity resolution: link visitors (browsers) to customers through their logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from monthmill.jobs.facts import CUSTOMER
from monthmill.jobs.raw import RawTables
from monthmill.operators.graphs import connected_components
from monthmill.operators.rows import union_by_name
from monthmill.operators.skew import join_lookup, with_group_totals
from monthmill.session import materialize, temporary_copy

VISITOR = "visitor_id"


def group_visitor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group browsers and customers into the connected components of the login graph.

    The group id is the group's smallest customer id, or null for a browser that never logged in.

    Each browser is first assigned to one of its customers (``anchor``). Only shared browsers add
    edges between customers, so the iterative graph algorithm runs on a small subset of the data.
    """
    events = RawTables(spark, data_dir)["web_events"]
    with temporary_copy(events.select(VISITOR, CUSTOMER).distinct()) as logins:
        visitors = materialize(
            logins.groupBy(VISITOR).agg(
                F.min(CUSTOMER).alias("anchor"),
                (count(CUSTOMER) > 1).alias("is_shared"),
            )
        )
        edges = join_lookup(
            logins, visitors.filter("is_shared"), VISITOR, member=CUSTOMER
        )
        components = connected_components(edges.select(CUSTOMER, "anchor"))

    identified_visitors = visitors.filter(col("anchor").isNotNull()).withColumnRenamed(
        "anchor", "node"
    )
    customers = (
        union_by_name([identified_visitors, components])
        .groupBy("node")
        .agg(
            coalesce(F.max("component"), "node").alias("component"),
            count(VISITOR).alias("n_anchored"),
        )
    )
    aggregations = {
        "group_id": (F.min, "node"),
        "n_customers": (F.sum, lit(1)),
        "n_visitors": (F.sum, "n_anchored"),
    }
    groups = with_group_totals(
        customers, group="component", member="node", totals=aggregations
    )

    anonymous_visitors = visitors.filter(col("anchor").isNull()).withColumns(
        {"n_customers": lit(0), "n_visitors": lit(1)}
    )
    resolved_visitors = join_lookup(identified_visitors, groups, "node", member=VISITOR)
    return union_by_name([resolved_visitors, anonymous_visitors]).select(
        VISITOR, *aggregations
    )
