"""Contract lineage across debt renegotiations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from monthmill.jobs.facts import CONTRACT
from monthmill.jobs.raw import RawTables
from monthmill.operators.graphs import trace_roots
from monthmill.operators.skew import with_group_totals


def trace_renegotiations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each contract to its root contract, with its depth and the size of the chain.

    Contracts whose references lead to a cycle have no root, so all four derived columns are null.
    """
    contracts = RawTables(spark, data_dir)["credit_contracts"]
    edges = contracts.select(CONTRACT, "replaces_id", "signed_at")
    chains = with_group_totals(
        trace_roots(edges, node=CONTRACT, parent="replaces_id"),
        group="root",
        member=CONTRACT,
        totals={
            "root_signed_at": (F.max, when(col("depth") == 0, col("signed_at"))),
            "chain_size": (F.sum, lit(1)),
        },
    )
    return chains.select(
        CONTRACT,
        col("root").alias("root_id"),
        col("depth").cast("int"),
        "root_signed_at",
        "chain_size",
    )
