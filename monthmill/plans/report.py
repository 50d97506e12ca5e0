"""Build reports and the failure check that determines whether downstream builds can run."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, when

from monthmill.errors import summarize
from monthmill.functions.months import MONTH
from monthmill.operators.rows import create_literal_df, union_by_name
from monthmill.plans.periods import Period, get_distinct_months
from monthmill.tables.table import Table
from monthmill.tables.writers import Kept

# Final states: SUCCESS or FAIL for a build, OK or FAIL for a check.
SUCCESS = "success"
FAIL = "fail"
OK = "ok"

_REPORT_SCHEMA = (
    "table_name string, period_id string, state string, n_rows bigint, error string, "
    "table_state string"
)


@dataclass(frozen=True)
class PeriodResult:
    """The result of building one period: the number of rows written, or the error if it failed.

    ``n_bytes`` is the size of its files, if it shares no partitions with other periods. ``gaps``
    lists the optional inputs that were missing from the build.
    """

    period: Period
    n_rows: int | None = None
    error: str | None = None
    n_bytes: int | None = None
    gaps: Sequence[str] = ()
    finished_at: datetime = field(
        default_factory=lambda: datetime.now(UTC), compare=False
    )

    @property
    def state(self) -> str:
        """``fail`` if there was an error, else ``success``, even for an empty period."""
        return SUCCESS if self.error is None else FAIL


@dataclass(frozen=True)
class BuildReport:
    """The per-period results of building one table.

    ``refused`` marks a build that never started because of an upstream failure or a missing input.
    ``kept`` maps folders that still hold replaced files from other runs to their size in bytes.
    """

    table: Table
    outcomes: Sequence[PeriodResult]
    refused: bool = False
    kept: Kept = field(default_factory=dict)

    @classmethod
    def failure(
        cls, table: Table, periods: Iterable[Period], error: Exception
    ) -> BuildReport:
        """Create a report that marks all periods as failed with the same error."""
        outcomes = [PeriodResult(period, error=summarize(error)) for period in periods]
        return cls(table, outcomes, refused=isinstance(error, BuildPreconditionError))

    @property
    def state(self) -> str:
        """``fail`` if any period failed, else ``success``."""
        return (
            FAIL if any(outcome.state == FAIL for outcome in self.outcomes) else SUCCESS
        )

    @property
    def landed(self) -> list[Period]:
        """The periods that succeeded."""
        return [outcome.period for outcome in self.outcomes if outcome.state == SUCCESS]

    def raise_on_failure(self) -> None:
        """Raise :class:`BuildFailed` if any period failed."""
        if self.state == FAIL:
            raise BuildFailed(self)


class BuildPreconditionError(ValueError):
    """Raised when a build cannot start because an upstream table failed or is incomplete."""


class BuildFailed(RuntimeError):
    """Raised when a table required by the caller fails to build."""

    def __init__(self, report: BuildReport) -> None:
        failures = (
            f"{outcome.period.id_in(report.table.name)}: {outcome.error}"
            for outcome in report.outcomes
            if outcome.state == FAIL
        )
        super().__init__("\n".join(failures))
        self.report = report


def failed_tables(reports: Iterable[BuildReport]) -> list[str]:
    """Return the sorted names of failed tables. Downstream builds can run if there are none."""
    return sorted(report.table.name for report in reports if report.state == FAIL)


def reports_to_df(spark: SparkSession, reports: Iterable[BuildReport]) -> DataFrame:
    """Convert reports to a DataFrame with one row per table and period."""
    records = (
        {
            "table_name": report.table.name,
            "period_id": outcome.period.id_in(report.table.name),
            "state": outcome.state,
            "n_rows": outcome.n_rows,
            "error": outcome.error,
            "table_state": report.state,
        }
        for report in reports
        for outcome in report.outcomes
    )
    return create_literal_df(spark, records, _REPORT_SCHEMA)


def audit_row_counts(spark: SparkSession, reports: Sequence[BuildReport]) -> DataFrame:
    """Like :func:`reports_to_df` for monthly tables, but recount the rows through the catalog.

    The counts reflect what readers will see rather than the metrics observed during the write.
    """
    report_df = reports_to_df(spark, reports)
    table_dfs = [
        report.table.read(spark)
        .filter(col(MONTH).isin(get_distinct_months(report.landed)))
        .select(concat(lit(f"{report.table.name}/{MONTH}="), MONTH).alias("period_id"))
        for report in reports
        if report.landed
    ]
    if not table_dfs:
        return report_df
    counts_df = union_by_name(table_dfs).groupBy("period_id").count()
    return (
        report_df.join(counts_df, "period_id", "left")
        .withColumn("n_rows", when(col("state") == SUCCESS, coalesce("count", lit(0))))
        .select(*report_df.columns)
    )
