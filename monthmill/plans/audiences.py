"""Audiences: named subsets of a population, each stored in a separate table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from monthmill.functions.months import MONTH
from monthmill.plans.build import DEFAULT_AUDIENCE, TableBuild
from monthmill.plans.periods import Period, get_distinct_months
from monthmill.plans.queries import OnePassSql, Query
from monthmill.tables.catalog import OVERWRITE

_STORED_MONTHS_SQL = (
    f"SELECT * FROM IDENTIFIER(:whole) WHERE array_contains(:months, {MONTH})"
)


def audience_table_name(name: str, audience: str) -> str:
    """Return the table name for an audience. The default audience has no suffix."""
    return name if audience == DEFAULT_AUDIENCE else f"{name}_{audience}"


def audience_build(parent: TableBuild, audience: str, condition: str) -> TableBuild:
    """Define a build for the rows of the parent table that match a SQL ``condition``.

    The audience table is stored in a sibling directory and is blocked if the parent build fails.
    If the parent is a monthly table in overwrite mode with all partitions registered, audiences
    filter its stored output, so the sources are read only once for all of them. Otherwise the
    parent's query is evaluated again.
    """
    source = parent.table
    table = replace(
        source,
        name=audience_table_name(source.name, audience),
        location=audience_table_name(source.location, audience),
    )
    query, periods = parent.query, parent.periods
    if (
        parent.mode == OVERWRITE
        and MONTH in source.partition_by
        and parent.listed is None
    ):
        query = OnePassSql(_STORED_MONTHS_SQL, params={"whole": source.full_name})
        periods = get_distinct_months(parent.periods)
    return TableBuild(
        table,
        _FilteredQuery(query, condition),
        periods,
        parent.mode,
        after=[source.name],
        partitions_values=parent.partitions_values,
        audience=audience,
    )


@dataclass(frozen=True)
class _FilteredQuery(Query):
    query: Query
    condition: str

    @property
    def periods_per_plan(self) -> int | None:
        return self.query.periods_per_plan

    def rows(self, spark: SparkSession, periods: Sequence[Period]) -> DataFrame:
        return self.query.rows(spark, periods).filter(self.condition)
