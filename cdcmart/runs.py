"""Replay historical runs over recorded data, limiting each run to the rows landed before its cutoff."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cdcmart.functions.times import at


@dataclass(frozen=True)
class Run:
    """A pipeline run at `time` whose incremental batch covers rows landed in [`since`, `until`)."""

    time: datetime
    since: datetime | None = None
    until: datetime | None = None

    def visible(self, landed: DataFrame) -> DataFrame:
        """Return the rows landed before `until`, or all rows if there is no cutoff."""
        return landed.where(col("landed_at") < at(self.until)) if self.until else landed

    def arrived(self, landed: DataFrame) -> DataFrame:
        """Return the incremental batch: rows visible to this run but not to any earlier run."""
        visible_rows = self.visible(landed)
        return (
            visible_rows.where(col("landed_at") >= at(self.since))
            if self.since
            else visible_rows
        )


def build_run_schedule(run_times: Sequence[datetime]) -> tuple[Run, ...]:
    """Build runs from ascending `run_times`. The last run has no cutoff and processes all remaining rows."""
    boundaries = [None, *run_times[:-1], None]
    return tuple(
        Run(time, since, until)
        for time, since, until in zip(run_times, boundaries, boundaries[1:])
    )


# Default replay schedule for the built-in queries.
REPORT_TIME = datetime(2026, 3, 1)
RUNS = build_run_schedule([datetime(2026, 2, 1), datetime(2026, 2, 15), REPORT_TIME])
EXTRACT_TIME = datetime(2026, 3, 1, 6)
# The midpoint of the week covered by the change feed, and the first daily run after that week.
MIDWEEK = datetime(2026, 3, 4, 12)
WEEK_END = datetime(2026, 3, 8)
