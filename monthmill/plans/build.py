"""Build a single table: validate inputs, write periods, publish and report the results."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import batched

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from monthmill.errors import SPARK_ERRORS, summarize
from monthmill.functions.months import MONTH
from monthmill.plans.inputs import find_missing_inputs, find_missing_months
from monthmill.plans.periods import (
    Period,
    PeriodLike,
    parse_periods,
    get_distinct_months,
)
from monthmill.plans.queries import (
    ERROR_COLUMN,
    PERIOD_COLUMN,
    Query,
    is_unexpected_month_error,
)
from monthmill.plans.report import (
    FAIL,
    BuildPreconditionError,
    BuildReport,
    PeriodResult,
    failed_tables,
)
from monthmill.sources.filesystem import get_folder_usage
from monthmill.tables.catalog import OVERWRITE, validate_write_mode
from monthmill.tables.partitions import Partition, parse_partition_specs
from monthmill.tables.table import Table
from monthmill.tables.writers import StagedWrite, Kept

log = logging.getLogger(__name__)

DEFAULT_AUDIENCE = "default"

# Errors caused by an invalid query or bad data are captured in the report; anything else is a bug.
BUILD_ERRORS = (*SPARK_ERRORS, ValueError)


@dataclass(frozen=True)
class TableBuild:
    """Build specification for a single table. An invalid specification raises ``ValueError``.

    Attributes:
        table: The target table and its storage settings.
        query: The query that produces the rows.
        periods: The periods to evaluate the query for: months, or mappings of several keys.
        mode: ``overwrite`` replaces the whole table, dropping any periods not listed.
            ``append`` adds rows and preserves existing ones.
        inputs: Catalog tables that must have data for every month in ``periods``, mapped to their
            month column. Unqualified names are resolved in the target table's database.
        after: Names of upstream tables in the model that must be built first.
        keep_partial: Whether to publish successful periods when others fail.
        optional_inputs: Like ``inputs``, but a missing month is only reported.
        partitions_values: If not empty, only these partitions are registered. Others are written
            but are not visible in the catalog.
        audience: The name of the population subset that the table contains.
        arrivals: For refreshes: source tables, mapped to their month and arrival time columns.
        reads_months: For refreshes: the months that a period reads from each upstream table, as
            offsets from the period's month. Defaults to that month only.
    """

    table: Table
    query: Query
    periods: Sequence[PeriodLike]
    mode: str = OVERWRITE
    inputs: Mapping[str, str] = field(default_factory=dict)
    after: Sequence[str] = ()
    keep_partial: bool = True
    optional_inputs: Mapping[str, str] = field(default_factory=dict)
    partitions_values: Sequence[Mapping[str, object]] = ()
    audience: str = DEFAULT_AUDIENCE
    arrivals: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    reads_months: Mapping[str, Sequence[int]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        validate_write_mode(self.mode)
        object.__setattr__(self, "periods", parse_periods(self.periods))
        parse_partition_specs(self.table.partition_by, self.partitions_values)

    @property
    def listed(self) -> set[Partition] | None:
        """The partitions to register, or None to register all of them."""
        return (
            parse_partition_specs(self.table.partition_by, self.partitions_values)
            or None
        )

    def source(self, spark: SparkSession, name: str) -> DataFrame:
        """Read an input table, resolving an unqualified name in the target table's database."""
        return spark.table(name if "." in name else f"{self.table.database}.{name}")


def build_table(
    spark: SparkSession, build: TableBuild, upstream: Iterable[BuildReport] = ()
) -> BuildReport:
    """Build a table and report each period's result; failures are reported, not raised.

    The table is left unchanged if an ``upstream`` build failed, an input month is missing or no
    period succeeds. A failed period contributes no rows and marks the build as failed.
    """
    publish = (
        StagedWrite.publish
        if build.mode == OVERWRITE
        else StagedWrite.publish_partitions
    )
    return run_build(spark, build, upstream, publish)


def run_build(
    spark: SparkSession,
    build: TableBuild,
    upstream: Iterable[BuildReport],
    publish: Callable[[StagedWrite, list[str]], Kept],
) -> BuildReport:
    """Like :func:`build_table`, but call ``publish`` with the staged write and successful months."""
    build.table.check_types()
    try:
        require_upstream_success(upstream)
        require_inputs(spark, build, build.periods)
        with StagedWrite(spark, build.table, build.listed) as staged:
            report = BuildReport(
                build.table, write_periods(staged, build, build.periods)
            )
            if report.landed:
                monthly_periods = (
                    period for period in report.landed if MONTH in dict(period.values)
                )
                report = replace(
                    report, kept=publish(staged, get_distinct_months(monthly_periods))
                )
    except BUILD_ERRORS as error:
        report = BuildReport.failure(build.table, build.periods, error)
    return log_report(report)


def build_and_read(spark: SparkSession, build: TableBuild) -> DataFrame:
    """Build a table and read it back from the catalog.

    Return an empty DataFrame if a missing input blocks the build. Any other failure raises.
    """
    report = build_table(spark, build)
    if report.refused:
        schema_df = build.query.rows(spark, build.periods).drop(
            PERIOD_COLUMN, ERROR_COLUMN
        )
        return build.table.typed_like(schema_df).empty(spark)
    report.raise_on_failure()
    return build.table.read(spark)


def require_upstream_success(upstream: Iterable[BuildReport]) -> None:
    """Raise ``BuildPreconditionError`` listing the failed upstream tables, if there are any."""
    if failed := failed_tables(upstream):
        raise BuildPreconditionError(f"Blocked by failed tables: {', '.join(failed)}")


def require_inputs(
    spark: SparkSession, build: TableBuild, periods: Sequence[Period]
) -> None:
    """Raise ``BuildPreconditionError`` listing the missing input months, if there are any."""
    sources = {
        name: (build.source(spark, name), column)
        for name, column in build.inputs.items()
    }
    if sources and (
        missing := find_missing_inputs(sources, get_distinct_months(periods))
    ):
        raise BuildPreconditionError(
            f"Input partitions are missing: {', '.join(missing)}"
        )


def write_periods(
    staged: StagedWrite, build: TableBuild, periods: Sequence[Period]
) -> list[PeriodResult]:
    """Write periods to staging in as few jobs as the query allows, and return a result for each."""
    results = []
    for batch in batched(periods, build.query.periods_per_plan or len(periods)):
        results += _write_with_fallback(staged, build, batch)
        errors = [result.error for result in results if result.error]
        if errors and not build.keep_partial:
            return [PeriodResult(period, error=errors[0]) for period in periods]

    missing_months = {
        name: find_missing_months(
            build.source(staged.spark, name), column, get_distinct_months(periods)
        )
        for name, column in build.optional_inputs.items()
    }
    return [
        replace(
            result,
            n_bytes=None if result.error else n_bytes,
            gaps=tuple(
                name
                for name, months in missing_months.items()
                if result.period.month in months
            ),
        )
        for result, n_bytes in zip(
            results, _get_bytes_written(staged, periods), strict=True
        )
    ]


def _write_with_fallback(
    staged: StagedWrite, build: TableBuild, periods: Sequence[Period]
) -> list[PeriodResult]:
    """Write all periods in one job, falling back to one job per period to isolate failures."""
    try:
        return _write_batch(staged, build.query, periods)
    except BUILD_ERRORS as error:
        error_message = summarize(error)
    if (
        len(periods) == 1
        or not build.keep_partial
        or is_unexpected_month_error(error_message)
    ):
        return [PeriodResult(period, error=error_message) for period in periods]
    log.warning(
        "%s: trying the periods one by one after: %s", build.table.name, error_message
    )
    return [
        result
        for period in periods
        for result in _write_with_fallback(staged, build, [period])
    ]


def _write_batch(
    staged: StagedWrite, query: Query, periods: Sequence[Period]
) -> list[PeriodResult]:
    """Write a batch. If the query flags invalid rows, an extra pass finds the periods to exclude."""
    df, errors, valid_periods = query.rows(staged.spark, periods), {}, periods
    if ERROR_COLUMN in df.columns:
        error_rows = (
            df.dropna(subset=ERROR_COLUMN)
            .groupBy(PERIOD_COLUMN)
            .agg(F.min(ERROR_COLUMN))
            .collect()
        )
        errors = {periods[index]: error or ERROR_COLUMN for index, error in error_rows}
        valid_periods = [period for period in periods if period not in errors]
        df = query.rows(staged.spark, valid_periods) if errors and valid_periods else df
    row_counts = dict(
        zip(
            valid_periods,
            (
                _write_and_count_rows(staged, df.drop(ERROR_COLUMN), len(valid_periods))
                if valid_periods
                else ()
            ),
        )
    )
    return [
        PeriodResult(period, row_counts.get(period), errors.get(period))
        for period in periods
    ]


def _write_and_count_rows(
    staged: StagedWrite, df: DataFrame, n_periods: int
) -> list[int]:
    # Counting after the last shuffle keeps the counts exact when earlier stages are recomputed.
    observation = Observation()
    count_exprs = (
        count_if(col(PERIOD_COLUMN) == i).alias(str(i)) for i in range(n_periods)
    )
    staged.save(
        staged.prepare(df, carry=[PERIOD_COLUMN])
        .observe(observation, *count_exprs)
        .drop(PERIOD_COLUMN)
    )
    row_counts = observation.get
    return [row_counts.get(str(i), 0) for i in range(n_periods)]


def _get_bytes_written(
    staged: StagedWrite, periods: Sequence[Period]
) -> list[int | None]:
    """Return the bytes staged per period, or all None unless each has its own month partition."""
    months = [dict(period.values).get(MONTH) for period in periods]
    if MONTH not in staged.table.partition_by or len(set(months) - {None}) < len(
        periods
    ):
        return [None] * len(periods)
    bytes_by_month = Counter()
    month_index = staged.table.partition_by.index(MONTH)
    for partition, path in staged.written:
        bytes_by_month[partition[month_index]] += get_folder_usage(
            staged.spark, path
        ).n_bytes
    return [bytes_by_month[month] for month in months]


def log_report(report: BuildReport) -> BuildReport:
    """Log each period's result and the table's state, then return the report unchanged."""
    for result in report.outcomes:
        period_id = result.period.id_in(report.table.name)
        if result.state == FAIL:
            log.error("%s failed: %s", period_id, result.error)
        else:
            log.info("%s has %d rows", period_id, result.n_rows)
        if result.gaps:
            log.warning("%s has no rows from %s", period_id, ", ".join(result.gaps))
    log.info("%s: %s", report.table.full_name, report.state)
    return report
