"""Parsing and arithmetic helpers on raw export text, odd values included."""

from __future__ import annotations

import datetime as dt

import numpy as np

from pyspark.sql import functions as F

from opskpi.functions import exprs as X


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_iso_timestamp_accepts_only_iso_on_real_days(spark):
    values = [
        "2026-01-05 10:00:00", "2026-01-05T10:00:00", "2026-01-05 10:00:00.000000",
        "0000-00-00 00:00:00", "N/A", "31/12/2025 10:00", "", None, "2023-02-29 00:00:00",
    ]
    got = _one(spark, values, X.parse_iso_timestamp)
    t = dt.datetime(2026, 1, 5, 10, 0)
    assert got == [t, t, t, None, None, None, None, None, None]


def test_parse_date_dropping_time(spark):
    values = ["2025-03-31", "2025-03-31 00:00:00", "2023-02-29", "not a date", None, "2025-3-31"]
    got = _one(spark, values, X.parse_date_dropping_time)
    d = dt.date(2025, 3, 31)
    assert got == [d, d, None, None, None, None]


def test_hours_between_is_signed(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, 0, 0), dt.datetime(2026, 1, 2, 6, 0)),
         (dt.datetime(2026, 1, 2, 6, 0), dt.datetime(2026, 1, 1, 0, 0))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(X.hours_between("a", "b")).collect()] == [30.0, -30.0]


def test_percent_is_null_for_zero_denominator(spark):
    df = spark.createDataFrame([(1, 4), (0, 0), (3, 3)], "a long, b long")
    assert [r[0] for r in df.select(X.percent("a", "b")).collect()] == [25.0, None, 100.0]


def test_round_half_even(spark):
    got = _one(spark, [0.0125, 0.0135, 2.5, -0.0004, None], lambda c: X.round_half_even(c, 3), "double")
    assert got == [float(np.round(0.0125, 3)), float(np.round(0.0135, 3)), 2.5, 0.0, None]
    assert str(got[3]) == "0.0"


def test_completed_status_variants(spark):
    values = ["COMPLETED", "completed", "Completed", "COMPLETED ", " COMPLETED", "완료", None, "IN_PROGRESS"]
    assert _one(spark, values, X.is_completed) == [True, True, True, False, False, False, False, False]
    korean = _one(spark, values, lambda c: X.is_completed(c, accept_korean=True))
    assert korean == [True, True, True, False, False, True, False, False]


def test_in_month_of(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, 0, 0), dt.date(2026, 1, 31)),
         (dt.datetime(2025, 12, 31, 23, 59), dt.date(2026, 1, 31)),
         (dt.datetime(2026, 2, 1, 0, 0), dt.date(2026, 1, 31)),
         (None, dt.date(2026, 1, 31))],
        "t timestamp_ntz, d date",
    )
    assert [r[0] for r in df.select(X.in_month_of("t", "d")).collect()] == [True, False, False, False]
