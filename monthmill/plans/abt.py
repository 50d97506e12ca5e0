"""Analytical base table (ABT): a population joined to its features, one row per entity and month."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from monthmill.functions.months import MONTH
from monthmill.operators.keys import find_sources_with_duplicate_keys
from monthmill.plans.build import TableBuild
from monthmill.plans.periods import Period, get_distinct_months
from monthmill.plans.queries import OnePass, Query
from monthmill.tables.table import Table


def join_features(
    population: DataFrame,
    features: Mapping[str, DataFrame],
    join_keys: Sequence[str],
    flag_presence: bool = False,
) -> DataFrame:
    """Left join each feature table to the population, prefixing its columns with its name.

    Features are null for unmatched rows; ``flag_presence`` adds a ``has_<name>`` column to
    distinguish that case. All joins use the same keys, so no table is shuffled twice.
    """
    for name, feature_df in features.items():
        columns = [
            col(c).alias(f"{name}_{c}")
            for c in feature_df.columns
            if c not in join_keys
        ]
        if flag_presence:
            columns.append(lit(True).alias(f"has_{name}"))
        population = population.join(
            feature_df.select(*join_keys, *columns), list(join_keys), "left"
        )
    if flag_presence and features:
        return population.fillna({f"has_{name}": False for name in features})
    return population


@dataclass(frozen=True)
class FeatureJoin(Query):
    """Base table query. Rejects feature tables with duplicate keys to prevent join fan-out."""

    population: Table
    features: Mapping[str, Table]
    entity: Sequence[str]
    flag_presence: bool = False

    def rows(self, spark: SparkSession, periods: Sequence[Period]) -> DataFrame:
        return OnePass(lambda months: self._join(spark, months)).rows(spark, periods)

    def _join(self, spark: SparkSession, months: list[str]) -> DataFrame:
        join_keys = [*self.entity, MONTH]
        population_df = _read_months(spark, self.population, months)
        feature_dfs = {
            name: _read_months(spark, t, months) for name, t in self.features.items()
        }
        if invalid_tables := find_sources_with_duplicate_keys(feature_dfs, join_keys):
            raise ValueError(
                f"Feature tables repeat the key {join_keys}: {', '.join(invalid_tables)}"
            )
        return join_features(population_df, feature_dfs, join_keys, self.flag_presence)


def _read_months(spark: SparkSession, table: Table, months: list[str]) -> DataFrame:
    """Read the given months, rederiving ``anomes`` to prevent dynamic partition pruning.

    When joining directly on the partition column, Spark plans a pruning subquery that repeats all
    earlier joins. That doubles the plan with every feature table, though the scan is already pruned.
    """
    df = spark.table(table.full_name).filter(col(MONTH).isin(months))
    return df.withColumn(MONTH, explode(array(MONTH)))


def base_table_build(
    table: Table,
    population: TableBuild,
    features: Mapping[str, TableBuild],
    entity: Sequence[str],
    flag_presence: bool = False,
) -> TableBuild:
    """Define a base table build that runs only if its population and feature builds succeed.

    It covers the population's months. ``features`` maps each column prefix to its table's build.
    The overwrite is all-or-nothing, so a failed run leaves the last successful version in place.
    """
    feature_tables = {prefix: build.table for prefix, build in features.items()}
    return TableBuild(
        table,
        FeatureJoin(population.table, feature_tables, entity, flag_presence),
        get_distinct_months(population.periods),
        after=[build.table.name for build in (population, *features.values())],
        keep_partial=False,
    )
