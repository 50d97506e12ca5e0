"""Month ranges for a job run, all derived from its reference month."""

from __future__ import annotations

from dataclasses import dataclass

from monthmill.functions.calendar import add_months, as_month, months_ending
from monthmill.plans.periods import RunDates

WINDOW_LENGTH = 3


@dataclass(frozen=True)
class MonthlyRun:
    """A job run for the ``reference`` month."""

    reference: str

    def __post_init__(self) -> None:
        object.__setattr__(self, "reference", as_month(self.reference))

    def shifted(self, months: int) -> MonthlyRun:
        """Return a run shifted forward by ``months``, or backward if it is negative."""
        return MonthlyRun(add_months(self.reference, months))

    @property
    def process(self) -> str:
        """The last month considered complete, which is the month before the reference month."""
        return add_months(self.reference, -1)

    @property
    def window(self) -> list[str]:
        """The months that a regular build covers."""
        return months_ending(self.reference, WINDOW_LENGTH)

    @property
    def year(self) -> list[str]:
        """The months that a backfill covers."""
        return months_ending(self.reference, 12)

    @property
    def dates(self) -> RunDates:
        """The reference and process month, for SQL templates."""
        return RunDates(self.reference, self.process)


DEFAULT_RUN = MonthlyRun("202501")
