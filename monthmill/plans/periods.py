"""Build periods: the parameter sets for which a table's query is evaluated."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from monthmill.functions.calendar import as_month, month_bounds
from monthmill.functions.months import MONTH

type PeriodLike = Period | int | str | Mapping[str, object]


@dataclass(frozen=True)
class Period:
    """A set of named parameter values, usually just a month."""

    values: tuple[tuple[str, object], ...]

    @classmethod
    def of(cls, period: PeriodLike) -> Period:
        """Create a period from a month (integer or string) or a mapping of keys to values."""
        if isinstance(period, Period):
            return period
        values = dict(period) if isinstance(period, Mapping) else {MONTH: period}
        if not values:
            raise ValueError("A period needs at least one key")
        if MONTH in values:
            values[MONTH] = as_month(values[MONTH])
        return cls(tuple(values.items()))

    @property
    def month(self) -> str:
        """The period's month. Raises ``ValueError`` if it has none."""
        if MONTH not in (values := dict(self.values)):
            raise ValueError(f"Period {self.label} has no {MONTH}")
        return values[MONTH]

    @property
    def label(self) -> str:
        """The period as ``key=value`` pairs, such as ``anomes=202501/pay_method=slip``."""
        return "/".join(f"{key}={value}" for key, value in self.values)

    @property
    def arguments(self) -> dict[str, object]:
        """Template parameters: the period's values, plus :func:`get_month_range_params` if monthly."""
        values = dict(self.values)
        return (
            get_month_range_params([self.month]) | values if MONTH in values else values
        )

    def id_in(self, table_name: str) -> str:
        """Return the ID that identifies this table and period in reports."""
        return f"{table_name}/{self.label}"


def get_month_range_params(months: list[str]) -> dict[str, object]:
    """Return template parameters for a sorted list of months.

    These are the list itself, its first and last month, and the half-open date range it covers.
    """
    first_month, last_month = months[0], months[-1]
    return {
        "months": months,
        "first_month": first_month,
        "last_month": last_month,
        "period_start": month_bounds(first_month)[0],
        "period_end": month_bounds(last_month)[1],
    }


def parse_periods(periods: Iterable[PeriodLike]) -> tuple[Period, ...]:
    """Parse a list of periods, which must be non-empty and contain no duplicates."""
    parsed = tuple(map(Period.of, periods))
    if not parsed:
        raise ValueError("At least one period is needed")
    label_counts = Counter(
        "/".join(sorted(period.label.split("/"))) for period in parsed
    )
    if duplicates := [label for label, count in label_counts.items() if count > 1]:
        raise ValueError(f"Periods are listed more than once: {', '.join(duplicates)}")
    return parsed


def get_distinct_months(periods: Iterable[Period]) -> list[str]:
    """Return the distinct months of ``periods`` in ascending order."""
    return sorted({period.month for period in periods})


@dataclass(frozen=True)
class RunDates:
    """A run's reference month and the last month whose data it treats as complete."""

    reference_date: int | str
    process_date: int | str

    def __post_init__(self) -> None:
        object.__setattr__(self, "reference_date", as_month(self.reference_date))
        object.__setattr__(self, "process_date", as_month(self.process_date))

    @property
    def arguments(self) -> dict[str, object]:
        """Template parameters: both months and their exclusive end dates."""
        return {
            "reference_date": self.reference_date,
            "reference_end": month_bounds(self.reference_date)[1],
            "process_date": self.process_date,
            "process_end": month_bounds(self.process_date)[1],
        }
