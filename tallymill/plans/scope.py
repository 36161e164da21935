"""The date range and data source that a report runs on."""

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit

from tallymill.functions import ColumnOrName, as_column
from tallymill.functions.times import DAY, timestamp_literal


@dataclass(frozen=True)
class Scope:
    """The `scope` limits a report to `from_day` through `to_day`; either bound is optional.

    Hourly, daily, weekly and monthly reports return the rows of their full result whose period
    overlaps this range, and read only the days those rows depend on. All other reports ignore data
    outside the range.

    `points_table` is the path of the table maintained by `merge_reading_corrections`. When set,
    points are read from that table as of its last merge instead of being derived from the readings,
    which avoids the largest shuffle. Tag and delivery reports always use the readings.
    """

    from_day: date | None = None
    to_day: date | None = None
    points_table: str | None = None

    def __post_init__(self) -> None:
        if self.from_day and self.to_day and self.from_day > self.to_day:
            raise ValueError(
                f"the first day, {self.from_day}, is after the last, {self.to_day}"
            )

    def covers(self, time_col: ColumnOrName) -> Column:
        """Return a predicate for dates or timestamps in range that can be pushed down to the scan."""
        time_col = as_column(time_col)
        always_true = lit(True)
        meets_lower_bound = (
            time_col >= timestamp_literal(self.from_day)
            if self.from_day
            else always_true
        )
        return meets_lower_bound & (
            time_col < timestamp_literal(self.to_day) + DAY
            if self.to_day
            else always_true
        )

    def widened(self, before: int = 0, after: int = 0) -> "Scope":
        """Return a copy extended by `before` days at the start and `after` days at the end."""
        return replace(
            self,
            from_day=self.from_day and self.from_day - timedelta(before),
            to_day=self.to_day and self.to_day + timedelta(after),
        )

    def with_history(self) -> "Scope":
        """Return a copy with no lower bound."""
        return replace(self, from_day=None)

    def weeks(self) -> "Scope":
        """Return a copy extended to full Monday-to-Sunday weeks."""
        before = self.from_day.weekday() if self.from_day else 0
        return self.widened(
            before, after=6 - self.to_day.weekday() if self.to_day else 0
        )

    def months(self, before: int = 0) -> "Scope":
        """Return a copy extended to full calendar months, plus `before` preceding months."""
        return replace(
            self,
            from_day=self.from_day and _month_start(self.from_day, -before),
            to_day=self.to_day and _month_start(self.to_day, 1) - DAY,
        )


ALL_DAYS = Scope()


def _month_start(day: date, month_offset: int) -> date:
    year, month = divmod(12 * day.year + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)
