"""Column expressions shared by every KPI.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen and never leave the JVM. Parsing is lenient: text that does not have
the expected shape becomes null instead of raising, which keeps ANSI mode safe.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted for raw export text.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
ISO_DATE_OPTIONAL_TIME = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?$"

# Status text meaning "done": the daily export writes COMPLETED in any case,
# the monthly export writes the Korean word for completed.
COMPLETED = "COMPLETED"
IN_PROGRESS = "IN_PROGRESS"
COMPLETED_KO = "완료"
IN_PROGRESS_KO = "진행 중"

MICROS_PER_HOUR = 3_600_000_000.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(c: str | Column) -> Column:
    """ISO `YYYY-MM-DD HH:MM:SS` (space or T, optional fraction) on a real day, else null."""
    c = col(c)
    return F.when(c.rlike(ISO_TIMESTAMP), c.try_cast("timestamp_ntz"))


def parse_iso_date(c: str | Column) -> Column:
    """`YYYY-MM-DD` on a real calendar day, else null."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def parse_date_dropping_time(c: str | Column) -> Column:
    """`YYYY-MM-DD`, optionally followed by a space and a time of day that is dropped."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE_OPTIONAL_TIME), F.substring(c, 1, 10).try_cast("date"))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Signed hours from `start` to `end` (timestamps without zone)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(MICROS_PER_HOUR)


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round the way NumPy and pandas do: scale, round half to even, unscale.

    Spark's `round` rounds half up and `bround` works on the decimal value, so
    the scaled double is rounded with `rint` instead. Adding 0.0 clears -0.0.
    """
    scale = float(10**digits)
    return F.rint(col(c) * scale) / scale + F.lit(0.0)


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """(a / b) * 100, in that order; null when b is 0."""
    return F.try_divide(col(numerator), col(denominator)) * F.lit(100.0)


def is_completed(status: str | Column, accept_korean: bool = False) -> Column:
    """Upper-cased status equals COMPLETED exactly (no trimming); null is not completed."""
    status = col(status)
    test = F.upper(status) == F.lit(COMPLETED)
    if accept_korean:
        test = test | (status == F.lit(COMPLETED_KO))
    return F.coalesce(test, F.lit(False))


def is_in_progress(status: str | Column, accept_korean: bool = True) -> Column:
    status = col(status)
    test = F.upper(status) == F.lit(IN_PROGRESS)
    if accept_korean:
        test = test | (status == F.lit(IN_PROGRESS_KO))
    return F.coalesce(test, F.lit(False))


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def next_month_start(d: str | Column) -> Column:
    return F.add_months(F.trunc(col(d), "month"), 1)


def in_month_of(ts: str | Column, d: str | Column) -> Column:
    """`ts` (timestamp or date) lies in the calendar month of date `d`; false for null."""
    ts = col(ts)
    start = month_start(d).cast("timestamp_ntz")
    end = next_month_start(d).cast("timestamp_ntz")
    return F.coalesce((ts.cast("timestamp_ntz") >= start) & (ts.cast("timestamp_ntz") < end), F.lit(False))


def month_label(d: str | Column) -> Column:
    return F.date_format(col(d), "yyyy-MM")


def month_end_after(d: str | Column, months: int | Column = 1) -> Column:
    """Last day of the month `months` after the month of `d` (always month-aware)."""
    return F.last_day(F.add_months(F.trunc(col(d), "month"), months))
