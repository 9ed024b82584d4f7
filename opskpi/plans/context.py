"""A run over one or many target dates.

`KpiRun` holds the snapshot tables, limited at the scan to the dates the
targets need, and the calendar of roles. `at()` attaches `target_date` to rows
of the snapshots that play a role for some target, by a broadcast join with
the calendar (five rows per target, so its size is bounded by the run).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opskpi.operators.calendar import ROLES, calendar, role_dates, snapshot_dates_for
from opskpi.sources.snapshots import SNAPSHOT_TABLES, Snapshots, as_dates, read_table

DEFAULT_TARGET = dt.date(2026, 1, 31)
KST = dt.timezone(dt.timedelta(hours=9))


def latest_target(now: dt.datetime | None = None) -> dt.date:
    """The day a scheduled daily run reports on: yesterday by Korean time."""
    return (now or dt.datetime.now(KST)).astimezone(KST).date() - dt.timedelta(days=1)


@dataclass(frozen=True)
class KpiRun:
    spark: SparkSession
    base: Snapshots
    targets: tuple[dt.date, ...]
    cal: DataFrame

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        targets: Iterable[str | dt.date] | None = None,
        roles: Iterable[str] = ROLES,
    ) -> "KpiRun":
        frames = {n: read_table(spark, data_dir, n) for n in SNAPSHOT_TABLES}
        return cls.from_frames(spark, frames, targets, roles)

    @classmethod
    def from_frames(
        cls,
        spark: SparkSession,
        frames: dict[str, DataFrame],
        targets: Iterable[str | dt.date] | None = None,
        roles: Iterable[str] = ROLES,
    ) -> "KpiRun":
        ts = tuple(as_dates(targets if targets is not None else [DEFAULT_TARGET]))
        base = Snapshots.from_frames(frames, snapshot_dates_for(ts, roles))
        return cls(spark, base, ts, calendar(spark, ts))

    def only(self, targets: Iterable[dt.date]) -> "KpiRun":
        """The same run for some of its target dates."""
        chosen = tuple(sorted(targets))
        return replace(self, targets=chosen, cal=calendar(self.spark, chosen))

    def dates(self, *roles: str) -> list[dt.date]:
        return sorted({d for t in self.targets for r, d in role_dates(t).items() if r in roles})

    def snap(self, *roles: str) -> Snapshots:
        """The snapshot tables limited to the dates of the given roles (a pushed-down filter)."""
        wanted = self.dates(*roles)
        return Snapshots(**{
            n: self.base.table(n).filter(F.col("date").isin(wanted)) for n in SNAPSHOT_TABLES
        })

    def at(self, df: DataFrame, *roles: str, keep_role: bool = False) -> DataFrame:
        """Rows of `df` whose `date` plays one of `roles`, with their `target_date`."""
        cal = F.broadcast(
            self.cal.filter(F.col("role").isin(list(roles))).withColumnRenamed("snapshot_date", "date")
        )
        out = df.join(cal, "date", "inner")
        return out if keep_role else out.drop("role")
