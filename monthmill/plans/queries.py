"""Queries that populate a table, defined as SQL templates or DataFrame code."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    raise_error,
    when,
)

from monthmill.functions.calendar import month_range
from monthmill.functions.months import MONTH, is_valid_month
from monthmill.operators.rows import parallel_union
from monthmill.plans.periods import (
    Period,
    PeriodLike,
    RunDates,
    parse_periods,
    get_distinct_months,
    get_month_range_params,
)
from monthmill.plans.placeholders import has_placeholders, resolve_placeholders
from monthmill.sources.layouts import Layout, union_layouts

# Internal column added to query results: the index of each row's period in the period list.
PERIOD_COLUMN = "_period"

# Optional query output column holding a row-level error or null. An error fails the row's period.
ERROR_COLUMN = "_fault"

SOURCES = "sources"

_UNEXPECTED_MONTH_MESSAGE = f"A row's {MONTH} is none of the months being built: "

# The current database is session state, which concurrent builds share.
_current_database_lock = threading.Lock()


def run_sql(
    spark: SparkSession,
    sql: str,
    database: str | None = None,
    params: Mapping[str, object] | None = None,
    views: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Resolve a SELECT's table names in ``database`` and bind its ``:name`` parameter markers.

    Parameters are bound by Spark and never interpolated into the SQL. The session's current catalog
    and database are restored afterwards, and ``views`` are registered for this query only.
    """
    with _current_database_lock:
        previous_namespace = (
            spark.catalog.currentCatalog(),
            spark.catalog.currentDatabase(),
        )
        registered_views = []
        try:
            if database:
                catalog, _, name = database.rpartition(".")
                _use_database(spark, catalog or previous_namespace[0], name)
            for name, df in (views or {}).items():
                df.createTempView(name)
                registered_views.append(name)
            return spark.sql(sql, args=dict(params or {}))
        except AnalysisException as error:
            if error.getCondition() == "UNBOUND_SQL_PARAMETER":
                param_name = error.getMessageParameters()["name"]
                raise ValueError(
                    f"The query needs a value for :{param_name}"
                ) from error
            raise
        finally:
            _use_database(spark, *previous_namespace)
            for name in registered_views:
                spark.catalog.dropTempView(name)


def _use_database(spark: SparkSession, catalog: str, database: str) -> None:
    spark.catalog.setCurrentCatalog(catalog)
    spark.catalog.setCurrentDatabase(database)


class Query(ABC):
    """Base class for queries that produce a table's rows for a list of periods."""

    @property
    def periods_per_plan(self) -> int | None:
        """The maximum number of periods per query plan, if the plan grows with each period."""
        return None

    @abstractmethod
    def rows(self, spark: SparkSession, periods: Sequence[Period]) -> DataFrame:
        """Return the rows of all ``periods``, with each row's period index in ``PERIOD_COLUMN``."""


@dataclass(frozen=True)
class SqlTemplate(Query):
    """A SELECT with ``:name`` markers or ``{name}`` placeholders, evaluated once per period.

    Aggregates, ranks and limits therefore never cross periods. The results are unioned into one
    plan, whose branches Spark runs in parallel. Period values override ``params``, which override
    the run dates. The union of all ``sources`` is available to the SQL as the view ``sources``.
    """

    text: str
    database: str | None = None
    params: Mapping[str, object] = field(default_factory=dict)
    run_dates: RunDates | None = None
    sources: Sequence[Layout] = ()

    def __post_init__(self) -> None:
        if not self.text.strip():
            raise ValueError("The query is empty")

    @property
    def periods_per_plan(self) -> int | None:
        return 12

    def rows(self, spark: SparkSession, periods: Sequence[Period]) -> DataFrame:
        period_keys = {key for period in periods for key in period.arguments}
        return parallel_union(
            self._bind(spark, period.arguments, period_keys).withColumn(
                PERIOD_COLUMN, lit(index)
            )
            for index, period in enumerate(periods)
        )

    def _bind(
        self,
        spark: SparkSession,
        period_params: Mapping[str, object],
        period_keys: Collection[str] = (),
    ) -> DataFrame:
        date_params = self.run_dates.arguments if self.run_dates else {}
        sql, params = self.text, {**date_params, **self.params, **period_params}
        if has_placeholders(sql, {*params, *period_keys}):
            sql = resolve_placeholders(sql, params)
        views = {SOURCES: union_layouts(spark, self.sources)} if self.sources else {}
        referenced_params = {
            name: value for name, value in params.items() if name in sql
        }
        return run_sql(spark, sql, self.database, referenced_params, views)


@dataclass(frozen=True)
class OnePassSql(SqlTemplate):
    """A SELECT evaluated once for all months. It must return ``anomes`` and separate months itself.

    Sources are scanned once regardless of how many months are built. ``:first_month`` and
    ``:last_month`` bound the period list, as do the dates ``:period_start`` and ``:period_end``.
    Months within that range that were not requested are dropped. Remaining rows are validated as
    in :class:`OnePass`.
    """

    drop_other_months: bool = False

    @property
    def periods_per_plan(self) -> int | None:
        return None

    def rows(self, spark: SparkSession, periods: Sequence[Period]) -> DataFrame:
        months = get_distinct_months(periods)
        df = self._bind(spark, get_month_range_params(months))
        skipped_months = set(month_range(months[0], months[-1])).difference(months)
        return _assign_periods_by_month(
            df, periods, self.drop_other_months, skipped_months
        )


@dataclass(frozen=True)
class OnePass(Query):
    """DataFrame code that computes a list of months in one pass and returns an ``anomes`` column.

    A null or invalid ``anomes`` fails the query. So does a month that was not requested, unless
    ``drop_other_months`` is set.
    """

    compute: Callable[[list[str]], DataFrame]
    drop_other_months: bool = False

    def rows(self, spark: SparkSession, periods: Sequence[Period]) -> DataFrame:
        return _assign_periods_by_month(
            self.compute(get_distinct_months(periods)), periods, self.drop_other_months
        )


def is_unexpected_month_error(error: str) -> bool:
    """Return whether a one-pass query failed on a row outside the requested periods."""
    return _UNEXPECTED_MONTH_MESSAGE in error


def _assign_periods_by_month(
    df: DataFrame,
    periods: Sequence[Period],
    drop_other_months: bool,
    skipped_months: Collection[str] = (),
) -> DataFrame:
    if any(len(period.values) > 1 for period in periods):
        raise ValueError(
            "A one-pass query can only be built for periods that are plain months"
        )
    # Drop rows of other months by exploding an empty array. A filter would be pushed down below the
    # query's aggregations and recompute the month for every source row.
    map_entries = [
        f"'{period.month}', array({index})" for index, period in enumerate(periods)
    ]
    map_entries += [f"'{month}', array()" for month in skipped_months]
    month = col(MONTH).cast("string")
    month_error = raise_error(
        concat(lit(_UNEXPECTED_MONTH_MESSAGE), coalesce(month, lit("null")))
    )
    fallback = (
        when(is_valid_month(month), array()).otherwise(month_error)
        if drop_other_months
        else month_error
    )
    period_indices = coalesce(expr(f"map({', '.join(map_entries)})")[month], fallback)
    return df.withColumn(PERIOD_COLUMN, explode(period_indices))


def select_periods(
    spark: SparkSession, query: Query, periods: Iterable[PeriodLike], table_name: str
) -> DataFrame:
    """Evaluate a query without writing it, adding a ``period_id`` prefixed with ``table_name``."""
    periods = parse_periods(periods)
    period_ids = lit([period.id_in(table_name) for period in periods])
    df = query.rows(spark, periods)
    return df.select(get(period_ids, PERIOD_COLUMN).alias("period_id"), "*").drop(
        PERIOD_COLUMN
    )
