"""How well the forecasts would have done: known months predicted from the months before them.

The last points of every series are tested. Each test point trains a model of its own on
a copy of the points before it, so neither the point itself nor anything later can reach
its prediction. Whether a point can be tested is decided before any model is trained.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opskpi.functions.exprs import month_end_after
from opskpi.operators.forecast import Series, for_each_batch, packed_series

TESTED_SCHEMA = ("companyId long, snapshotDate date, history_points long, actual double, last_value double, predicted double")


def _numbered(series: DataFrame) -> DataFrame:
    """Each point's place in its company's series, counted from both ends, and the date before it."""
    by_date = Window.partitionBy("companyId").orderBy("snapshotDate")
    return series.select(
        "companyId", "snapshotDate", "value",
        (F.row_number().over(by_date) - 1).alias("points_before"),
        F.lag("snapshotDate").over(by_date).alias("date_before"),
        (F.count("*").over(Window.partitionBy("companyId")) - F.row_number().over(by_date)).alias("points_after"))


def _training_copies(series: DataFrame, last: int, min_history: int) -> DataFrame:
    """The series of each testable point up to that point, told apart by `tested`, the points that follow it."""
    numbered = _numbered(series)
    follows = F.col("snapshotDate") == month_end_after("date_before")
    testable = numbered.filter((F.col("points_after") < last) & (F.col("points_before") >= min_history) & follows).select(
        "companyId", F.col("points_after").alias("tested"))
    first_test = F.least(F.col("points_after"), F.lit(last - 1))
    copies = numbered.withColumn("tested", F.explode(F.sequence(F.lit(0).cast("long"), first_test)))
    return copies.join(testable, ["companyId", "tested"], "left_semi").select("companyId", "tested", "snapshotDate", "value")


def backtest(series: DataFrame, next_values: Callable[[list[Series]], list[float | None]], min_history: int, last: int = 3) -> DataFrame:
    """One row per tested point of `series` (companyId, snapshotDate, value; one row a month).

    Tested are a company's `last` points that have `min_history` points before them and
    lie one month after the previous point. `next_values` forecasts the month after each of many series; `predicted` is null
    where it gives None. `last_value`, the previous point's value, is what a naive forecast would say.
    """
    def test(companies: list[int], series: list[Series]) -> list[tuple]:
        predicted = next_values([(dates[:-1], y[:-1]) for dates, y in series])
        return [(company, dates[-1], len(y) - 1, float(y[-1]), float(y[-2]), p) for company, (dates, y), p in zip(companies, series, predicted)]

    if last < 1:
        return series.sparkSession.createDataFrame([], TESTED_SCHEMA)
    copies = packed_series(_training_copies(series, last, min_history), min_history + 1, "companyId", "tested")
    return for_each_batch(copies, test, T.StructType.fromDDL(TESTED_SCHEMA))
