"""Monthly KPI histories: scanning, cleaning and forecast features.

A history is a long table (companyId, snapshotDate, value), one row a month.
Cleaning and features are Catalyst expressions over windows partitioned by
company; a company's series is one row per month, so each window partition
is bounded by the length of the history, not by the data volume.
"""

from __future__ import annotations

import logging
import math

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opskpi.functions.exprs import nan_to_null, parse_date_dropping_time

log = logging.getLogger(__name__)

HISTORIES = {
    "leadtime_history": "shipmentLeadTimeAvg",
    "turnover_history": "turnOverRate",
}
LAGS = (1, 2, 3, 6)
ROLLS = (3, 6)
FEATURES = ["moy", "moy_sin", "moy_cos"] + [f"lag_{k}" for k in LAGS] + [f"roll_mean_{n}" for n in ROLLS] + [
    f"roll_std_{n}" for n in ROLLS
]


def read_history(spark: SparkSession, path: str, series: str) -> DataFrame | None:
    """Raw history rows with their place in the files (by file name, then row); None (with a warning) when the file is missing."""
    try:
        df = spark.read.parquet(path)
        df.schema  # resolves the path now
    except AnalysisException as e:
        if (e.getCondition() or "").startswith("PATH_NOT_FOUND"):
            log.warning("history file not found: %s", path)
            return None
        raise
    return df.select(
        F.lit(series).alias("series"),
        F.col("companyId").cast("bigint").alias("companyId"),
        parse_date_dropping_time(F.col("snapshotDate").cast("string")).alias("snapshotDate"),
        nan_to_null(F.col(series).cast("double")).alias("value"),
        F.struct("_metadata.file_path", "_metadata.row_index").alias("_seq"),
    )


def month_end_filter(history: DataFrame) -> DataFrame:
    """One row per company and month-end date; rows not on a month-end are dropped; last row wins."""
    kept = history.filter(
        F.col("companyId").isNotNull()
        & F.col("snapshotDate").isNotNull()
        & (F.col("snapshotDate") == F.last_day("snapshotDate"))
    )
    return kept.groupBy("companyId", "snapshotDate").agg(F.max_by("value", "_seq").alias("value"))


def month_end_snap(history: DataFrame) -> DataFrame:
    """One non-negative value per company and month: finite values, moved to their month-end."""
    v = F.col("value")
    kept = history.filter(
        F.col("companyId").isNotNull() & F.col("snapshotDate").isNotNull() & v.isNotNull()
        & (F.abs(v) != F.lit(float("inf")))
    )
    return (
        kept.withColumn("month_end", F.last_day("snapshotDate"))
        .groupBy("companyId", "month_end")
        .agg(F.greatest(F.max_by("value", F.struct("snapshotDate", "_seq")), F.lit(0.0)).alias("value"))
        .withColumnRenamed("month_end", "snapshotDate")
    )


def clean_for_horizon(history: DataFrame) -> DataFrame:
    """Month-end rows with null, NaN and infinite values dropped and values floored at 0."""
    v = F.col("value")
    return month_end_filter(history).filter(v.isNotNull() & (F.abs(v) != F.lit(float("inf")))).withColumn(
        "value", F.greatest(v, F.lit(0.0))
    )


def features(series: DataFrame) -> DataFrame:
    """The eleven calendar, lag and trailing-window features of (companyId, snapshotDate, value)."""
    w = Window.partitionBy("companyId").orderBy("snapshotDate")
    y = F.col("y")
    moy = F.month("snapshotDate")
    cols = [
        "companyId", "snapshotDate", "y",
        moy.alias("moy"),
        F.sin(2 * math.pi * moy / 12).alias("moy_sin"),
        F.cos(2 * math.pi * moy / 12).alias("moy_cos"),
    ]
    cols += [F.lag(y, k).over(w).alias(f"lag_{k}") for k in LAGS]
    cols += [F.avg(y).over(w.rowsBetween(-n, -1)).alias(f"roll_mean_{n}") for n in ROLLS]
    cols += [F.stddev_samp(y).over(w.rowsBetween(-n, -1)).alias(f"roll_std_{n}") for n in ROLLS]
    return series.select("companyId", "snapshotDate", F.col("value").alias("y")).select(*cols)


def feature_matrix(months: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The same eleven features in NumPy for one series (rows in date order; NaN where undefined).

    Used inside a company's group when forecasts are fed back step by step.
    """
    n = len(y)
    out = np.full((n, len(FEATURES)), np.nan)
    out[:, 0] = months
    out[:, 1] = np.sin(2 * math.pi * months / 12)
    out[:, 2] = np.cos(2 * math.pi * months / 12)
    for c, k in enumerate(LAGS, start=3):
        if k < n:
            out[k:, c] = y[:-k]
    for c, w in enumerate(ROLLS, start=3 + len(LAGS)):
        for t in range(1, min(w, n)):
            out[t, c] = y[:t].mean()
            if t > 1:
                out[t, c + len(ROLLS)] = y[:t].std(ddof=1)
        if w < n:
            windows = np.lib.stride_tricks.sliding_window_view(y, w)[:-1]
            out[w:, c], out[w:, c + len(ROLLS)] = windows.mean(axis=1), windows.std(axis=1, ddof=1)
    return out
