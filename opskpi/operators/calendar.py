"""Which snapshot each input role of a target date refers to.

A target date T needs the snapshot of T itself, of the first day of its month
(M0) and of the three previous month-ends (P1-P3). Dates match exactly; there
is no fallback to the nearest snapshot. The calendar is a tiny frame (five rows
per target date) that every KPI joins by broadcast, so one plan serves a single
day and a long backfill alike.
"""

from __future__ import annotations

import datetime as dt
import functools
from calendar import monthrange
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opskpi.sources.snapshots import SNAPSHOT_TABLES, as_dates

ROLES = ("T", "M0", "P1", "P2", "P3")
HISTORY_ROLES = ("P1", "P2", "P3")

CALENDAR_SCHEMA = T.StructType([
    T.StructField("target_date", T.DateType(), False),
    T.StructField("role", T.StringType(), False),
    T.StructField("snapshot_date", T.DateType(), False),
])


class MissingSnapshotError(RuntimeError):
    """A snapshot that a run cannot do without has no rows."""


def month_end(d: dt.date, months: int) -> dt.date:
    """Last day of the month that lies `months` after the month of `d` (before it when negative)."""
    year, month = divmod(d.year * 12 + d.month - 1 + months, 12)
    return dt.date(year, month + 1, monthrange(year, month + 1)[1])


def role_dates(target: dt.date) -> dict[str, dt.date]:
    return {
        "T": target,
        "M0": target.replace(day=1),
        "P1": month_end(target, -1),
        "P2": month_end(target, -2),
        "P3": month_end(target, -3),
    }


def snapshot_dates_for(targets: Iterable[dt.date], roles: Iterable[str] = ROLES) -> list[dt.date]:
    """Every snapshot date the given targets read in the given roles (for scan pushdown)."""
    roles = tuple(roles)
    return sorted({d for t in targets for r, d in role_dates(t).items() if r in roles})


def calendar(spark: SparkSession, targets: Iterable[str | dt.date]) -> DataFrame:
    """(target_date, role, snapshot_date) for every target and role."""
    rows = [(t, r, d) for t in as_dates(targets) for r, d in role_dates(t).items()]
    return spark.createDataFrame(rows, CALENDAR_SCHEMA)


def roles(cal: DataFrame, *names: str) -> DataFrame:
    """The calendar rows of the given roles, marked for broadcast (five rows per target)."""
    return F.broadcast(cal.filter(F.col("role").isin(list(names))))


def require_stock_snapshots(item: DataFrame, targets: Iterable[dt.date]) -> None:
    """Fail when `item` has no rows at one of the target dates."""
    targets = as_dates(targets)
    present = {
        r["date"]
        for r in item.filter(F.col("date").isin(targets)).select("date").distinct().collect()
    }
    missing = [t.isoformat() for t in targets if t not in present]
    if missing:
        raise MissingSnapshotError(f"item has no rows at target date(s): {', '.join(missing)}")


def missing_inputs(frames: Mapping[str, DataFrame], targets: Iterable[dt.date],
                   month_start: Iterable[str] = SNAPSHOT_TABLES) -> dict[dt.date, list[str]]:
    """Per target date, the "table at date" inputs without rows that a run needs.

    Every table must have rows at the target date, and those named in `month_start` at its month start. The
    previous month-ends may lack some: they then count as empty.
    """
    targets, month_start = as_dates(targets), set(month_start)
    needed = snapshot_dates_for(targets, ("T", "M0"))
    dates = [frames[n].filter(F.col("date").isin(needed)).select(F.lit(n).alias("name"), "date") for n in SNAPSHOT_TABLES]
    present = {(r["name"], r["date"]) for r in functools.reduce(DataFrame.unionByName, dates).distinct().collect()}
    missing = {
        t: [f"{n} at {d.isoformat()}" for d in sorted({t, t.replace(day=1)}) for n in SNAPSHOT_TABLES
            if (d == t or n in month_start) and (n, d) not in present]
        for t in targets
    }
    return {t: names for t, names in missing.items() if names}


def require_inputs(frames: Mapping[str, DataFrame], targets: Iterable[dt.date], month_start: Iterable[str] = SNAPSHOT_TABLES) -> None:
    """Fail, naming tables and dates, when a run for one of the targets lacks an input."""
    missing = missing_inputs(frames, targets, month_start)
    if missing:
        raise MissingSnapshotError("; ".join(f"{t.isoformat()} needs {', '.join(names)}" for t, names in missing.items()))


def snapshot_selection(item: DataFrame, spark: SparkSession, targets: Iterable[str | dt.date]) -> DataFrame:
    targets = as_dates(targets)
    require_stock_snapshots(item, targets)
    return calendar(spark, targets)


def snapshot_dates_in(df: DataFrame) -> list[dt.date]:
    """Distinct snapshot dates of a table (a tiny aggregate, one value per day)."""
    return sorted(r["date"] for r in df.select("date").distinct().collect())
