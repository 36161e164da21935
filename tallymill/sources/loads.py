"""Split a log into incremental load batches of whole arrival days, oldest first."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from itertools import accumulate, groupby
from math import ceil

from pyspark.sql import Column, DataFrame

from tallymill.functions.times import day_of, in_date_range
from tallymill.sources.stored import Receipt

# More loads lose less work on failure; fewer loads rewrite the same partitions less often.
DEFAULT_LOADS = 2


@dataclass(frozen=True)
class LoadBatch:
    """A set of arrival days from a log, with the row count for each day."""

    day_rows: dict[date, int]

    @property
    def receipt(self) -> Receipt:
        """Row counts that mark this load as merged. A day's entry goes stale if it gains rows."""
        return {day.isoformat(): row_count for day, row_count in self.day_rows.items()}

    def covers(self) -> Column:
        """Return a predicate matching log rows received on one of this load's days."""
        return is_received_on(self.day_rows)


def is_received_on(days: Collection[date]) -> Column:
    """Return a predicate for log rows received on one of `days`, written to allow pushdown."""
    return in_date_range("received_at", min(days), max(days)) & day_of(
        "received_at"
    ).isin(list(days))


def plan_loads(
    log_df: DataFrame,
    num_loads: int = DEFAULT_LOADS,
    done: Receipt | None = None,
    rows_per_load: int | None = None,
) -> list[LoadBatch]:
    """Split the days that are new or changed since `done` into `num_loads` loads of similar size.

    Returns more loads if needed to stay near `rows_per_load`, and fewer if there are not enough
    days. Only one count per calendar day is collected to the driver.
    """
    if num_loads < 1:
        raise ValueError(f"loads must be at least 1, not {num_loads}")
    daily_counts = log_df.groupBy(day_of("received_at")).count().collect()
    pending = sorted(
        (day, count)
        for day, count in daily_counts
        if (done or {}).get(day.isoformat()) != count
    )
    total_rows = sum(count for _, count in pending)
    if rows_per_load:
        num_loads = max(num_loads, ceil(total_rows / rows_per_load))
    # Assign each day to the load that contains its middle row.
    load_by_day = {
        day: (2 * running_total - count) * num_loads // (2 * total_rows)
        for (day, count), running_total in zip(
            pending, accumulate(count for _, count in pending)
        )
    }
    return [
        LoadBatch(dict(group))
        for _, group in groupby(pending, key=lambda entry: load_by_day[entry[0]])
    ]
