"""The months in which a KPI history moved to a new level and stayed there.

A company's series is cut into stretches so that the squared distances from the
stretches' means, plus a price per cut, are least. The price follows the series' own
month-to-month noise. Dynamic programming finds the best cuts; a series is a few dozen
months long, so each company is solved in its own group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from opskpi.operators.forecast import sorted_series, spread_groups

SHORTEST = 12  # months; seasons are no change of level
PRICE = 3.0
LEVELS_SCHEMA = "companyId long, first_date date, last_date date, points long, level double, change double"


def best_cuts(y: np.ndarray) -> tuple[int, ...]:
    """Where new stretches begin. Of equally good ways to cut, the one with fewest cuts, then the earliest cuts."""
    n = len(y)
    if n < 2 * SHORTEST:
        return ()
    y = y - y[0]  # a constant series becomes exactly zero
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (y, y * y))
    price = PRICE * np.mean(np.diff(y) ** 2) / 2 * math.log(n)
    same = 1e-9 * (squares[n] - sums[n] ** 2 / n)

    def spread(i: int, j: int) -> float:
        return squares[j] - squares[i] - (sums[j] - sums[i]) ** 2 / (j - i)

    best = {0: (0.0, ())}
    for end in range(SHORTEST, n + 1):
        ways = [(best[i][0] + spread(i, end) + (price if i else 0.0), best[i][1] + ((i,) if i else ()))
                for i in best if end - i >= SHORTEST]
        least = min(cost for cost, _ in ways)
        best[end] = min((w for w in ways if w[0] <= least + same), key=lambda w: (len(w[1]), w[1]))
    return best[n][1]


def _stretches(pdf: pd.DataFrame) -> pd.DataFrame:
    dates, y = sorted_series(pdf)
    edges = [0, *best_cuts(y), len(y)]
    means = [float(np.mean(y[i:j])) for i, j in zip(edges, edges[1:])]
    changes = [None] + [b - a for a, b in zip(means, means[1:])]
    rows = [(int(pdf["companyId"].iloc[0]), dates[i], dates[j - 1], j - i, mean, change)
            for i, j, mean, change in zip(edges, edges[1:], means, changes)]
    return pd.DataFrame(rows, columns=["companyId", "first_date", "last_date", "points", "level", "change"])


def levels(series: DataFrame) -> DataFrame:
    """One row per stretch of each company's series (companyId, snapshotDate, value; no nulls)."""
    return spread_groups(series.select("companyId", "snapshotDate", "value"), "companyId").groupBy("companyId").applyInPandas(
        _stretches, LEVELS_SCHEMA)
