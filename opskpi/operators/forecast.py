"""Per-company forecasts of the monthly lead time and turnover series.

Spark cleans the histories, packs each company's series (one point a month)
into one row, drops those that are too short and deals the rest over the cores. Each
task fits the models of many companies side by side in NumPy, each on its own company's series
only, so a company's forecast never depends on another's data.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opskpi.functions.workers import ensure_on_workers
from opskpi.operators import smoothing, trees
from opskpi.operators.calendar import month_end
from opskpi.operators.series import LAGS, ROLLS, feature_matrix

log = logging.getLogger(__name__)

Series = tuple[list[dt.date], np.ndarray]  # month-ends in order, and their values

PARTITIONS_PER_CORE = 3
SERIES_PER_TASK = 768  # the more series a task holds, the less each of them costs
SERIES_AT_ONCE = 1024  # bounds a task's memory: their trees take about 300 MB
LEAD_TIME_MIN_HISTORY = 24
TURNOVER_MIN_HISTORY = 12
TURNOVER_HORIZON_MIN_HISTORY = 24
LOOK_BACK = max(LAGS + ROLLS)
MIN_TREE_ROWS = 12  # complete feature rows needed before the residual trees are fitted
FIT_ERRORS = (ValueError, FloatingPointError, np.linalg.LinAlgError)
TREE_MODEL_LABEL = "XGBoost"  # label of the boosted-tree model in horizon outputs


def round3(x: float) -> float:
    return float(np.rint(x * 1000.0) / 1000.0) + 0.0


def spread_groups(series: DataFrame, *keys: str) -> DataFrame:
    """`series` dealt over every core by `keys`, so that groups are trained in parallel.

    The histories are small, so adaptive execution would merge their shuffle
    into one partition and train every model in one task. An explicit
    hash repartition is kept as it is, and windows and `applyInPandas` over the same
    keys reuse it without another shuffle. Several partitions per core even out
    groups that take longer than others.
    """
    spark = series.sparkSession
    ensure_on_workers(spark)
    return series.repartition(PARTITIONS_PER_CORE * max(1, spark.sparkContext.defaultParallelism), *keys)


def packed_series(series: DataFrame, min_history: int, *keys: str) -> DataFrame:
    """One row per group of `keys` with at least `min_history` points: the keys, `dates` and `values` in date order.

    The number of partitions follows the number of series. The cores that the session knows of are no measure for it:
    they are few while executors are still joining.
    """
    spark = series.sparkSession
    ensure_on_workers(spark)
    trained = series.groupBy(*keys).agg(F.count("*").alias("points")).filter(F.col("points") >= min_history).count()
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(trained / SERIES_PER_TASK))
    points = F.array_sort(F.collect_list(F.struct("snapshotDate", "value"))).alias("points")
    return series.repartition(tasks, *keys).groupBy(*keys).agg(points).filter(F.size("points") >= min_history).select(
        *keys, F.col("points.snapshotDate").alias("dates"), F.col("points.value").alias("values"))


def for_each_batch(packed: DataFrame, fn: Callable[[list, list[Series]], list[tuple]], schema: T.StructType) -> DataFrame:
    """The rows that `fn` makes of the first keys and the series of up to `SERIES_AT_ONCE` rows of `packed` at a time.

    The batches of a task are of about equal size, since series in a small batch cost several times as much.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            size = math.ceil(len(pdf) / max(1, math.ceil(len(pdf) / SERIES_AT_ONCE)))
            for k in range(0, len(pdf), max(1, size)):
                part = pdf.iloc[k:k + size]
                series = [(list(d), np.array(v, dtype=float)) for d, v in zip(part["dates"], part["values"])]
                yield pd.DataFrame(fn([int(c) for c in part["companyId"]], series), columns=schema.names)
    return packed.mapInPandas(run, schema)


def sorted_series(pdf: pd.DataFrame) -> tuple[list[dt.date], np.ndarray]:
    pdf = pdf.sort_values("snapshotDate", kind="stable")
    dates = [d if isinstance(d, dt.date) else pd.Timestamp(d).date() for d in pdf["snapshotDate"]]
    return dates, pdf["value"].to_numpy(dtype=float)


def _training_rows(X: np.ndarray) -> np.ndarray:
    return ~np.isnan(X).any(axis=1)


def _next_features(dates: list[dt.date], y: list[float], next_date: dt.date) -> np.ndarray:
    """The features of the month after a series; none looks back further than `LOOK_BACK` months."""
    months = np.array([d.month for d in dates[-LOOK_BACK:]] + [next_date.month], dtype=float)
    return feature_matrix(months, np.array(list(y[-LOOK_BACK:]) + [np.nan]))[-1]


def _fit(series: list[Series], targets: list[np.ndarray], params: trees.TreeParams) -> trees.BoostedTrees:
    """A model per series of its target by its features, from the rows without a missing feature."""
    features = [feature_matrix(np.array([d.month for d in dates], dtype=float), y) for dates, y in series]
    keep = [_training_rows(X) for X in features]
    return trees.fit_each([X[k] for X, k in zip(features, keep)], [t[k] for t, k in zip(targets, keep)], params)


def _feed_forward(series: list[Series], model: trees.BoostedTrees, horizon: int, ets=None, use_trees=None, floor=False) -> list[list[tuple]]:
    """Predict `horizon` months of each series, appending each (unrounded) prediction to its history."""
    grown = [(list(dates), list(y)) for dates, y in series]
    out = [[] for _ in series]
    for h in range(horizon):
        following = [month_end(dates[-1], 1) for dates, _ in grown]
        resids = model.predict(np.array([_next_features(*one, day) for one, day in zip(grown, following)]), np.arange(len(series)))
        for i, (day, resid) in enumerate(zip(following, resids)):
            resid = float(resid) if use_trees is None or use_trees[i] else 0.0
            base = float(ets[i][h]) if ets is not None else 0.0
            pred = base + resid
            if floor:
                pred = max(0.0, pred)
            out[i].append((day, base, resid, pred))
            grown[i][0].append(day)
            grown[i][1].append(pred)
    return out


# ------------------------------------------------------------------ lead time

LEAD_TIME_SCHEMA = T.StructType([
    T.StructField("companyId", T.LongType()),
    T.StructField("snapshotDate", T.DateType()),
    T.StructField("shipmentLeadTimeAvg_pred", T.DoubleType()),
    T.StructField("xgb_used", T.StringType()),
])


def _boosted(series: list[Series], horizon: int) -> list[list[tuple]]:
    return _feed_forward(series, _fit(series, [y for _, y in series], trees.LEAD_TIME_TREES), horizon)


def next_lead_time(series: list[Series]) -> list[float | None]:
    """The lead time forecast for the month after each series."""
    return [round3(rows[0][-1]) for rows in _boosted(series, 1)]


def _lead_times(horizon: int):
    def fn(companies: list[int], series: list[Series]) -> list[tuple]:
        return [(cid, d, round3(p), TREE_MODEL_LABEL) for cid, rows in zip(companies, _boosted(series, horizon)) for d, _, _, p in rows]
    return fn


def lead_time_forecast_horizon(series: DataFrame, horizon: int = 1, min_history: int = LEAD_TIME_MIN_HISTORY) -> DataFrame:
    """(companyId, snapshotDate, shipmentLeadTimeAvg_pred, xgb_used) for the next `horizon` months.

    `series` is the cleaned history (companyId, snapshotDate, value) with nulls dropped.
    """
    eligible = packed_series(series.filter(F.col("value").isNotNull()), min_history, "companyId")
    return for_each_batch(eligible, _lead_times(horizon), LEAD_TIME_SCHEMA)


def lead_time_forecast(series: DataFrame, min_history: int = LEAD_TIME_MIN_HISTORY) -> DataFrame:
    """Next-month lead time per company: (company_id, forecast_date, pred_shipment_lead_time)."""
    return lead_time_forecast_horizon(series, 1, min_history).select(
        F.col("companyId").alias("company_id"),
        F.col("snapshotDate").alias("forecast_date"),
        F.col("shipmentLeadTimeAvg_pred").alias("pred_shipment_lead_time"),
    )


# ------------------------------------------------------------------ smoothing

SMOOTHING_SCHEMA = T.StructType([
    T.StructField("companyId", T.LongType()),
    T.StructField("snapshotDate", T.DateType()),
    T.StructField("ets_forecast", T.DoubleType()),
])


def _smoothed(horizon: int):
    def fn(companies: list[int], series: list[Series]) -> list[tuple]:
        forecasts = [smoothing.fit_smoothing(y).forecast(horizon) for _, y in series]
        return [(cid, month_end(dates[-1], h), float(fc[h - 1]))
                for cid, (dates, _), fc in zip(companies, series, forecasts) for h in range(1, horizon + 1)]
    return fn


def smoothing_forecast(series: DataFrame, horizon: int = 1, min_history: int = TURNOVER_MIN_HISTORY) -> DataFrame:
    return for_each_batch(packed_series(series, min_history, "companyId"), _smoothed(horizon), SMOOTHING_SCHEMA)


# ------------------------------------------------------------------- turnover

HYBRID_SCHEMA = T.StructType([
    T.StructField("companyId", T.LongType()),
    T.StructField("snapshotDate", T.DateType()),
    T.StructField("turnOverRate_ets", T.DoubleType()),
    T.StructField("turnOverRate_resid", T.DoubleType()),
    T.StructField("turnOverRate_pred", T.DoubleType()),
    T.StructField("xgb_used", T.BooleanType()),
])


def _smooth(y: np.ndarray, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """The smoothed forecast, and what smoothing leaves unexplained of each point."""
    fit = smoothing.fit_smoothing(y)
    ets = fit.forecast(horizon)
    resid = y - fit.fitted
    if not np.isfinite([*ets, np.square(resid).sum()]).all():
        raise FloatingPointError("the values of the series are too large to be smoothed")
    return ets, resid


def _hybrid(names: list, series: list[Series], horizon: int) -> list[tuple[list[tuple], bool] | None]:
    """The forecast months of each series, and whether trees took part; None (with a warning) where smoothing fails."""
    out: list[tuple[list[tuple], bool] | None] = [None] * len(series)
    smoothed = {}
    for i, (_, y) in enumerate(series):
        try:
            smoothed[i] = _smooth(y, horizon)
        except FIT_ERRORS:
            log.warning("no turnover forecast for company %s", names[i], exc_info=True)
    if not smoothed:
        return out
    fitted = [series[i] for i in smoothed]
    ets, resids = zip(*smoothed.values())
    model = _fit(fitted, list(resids), trees.TURNOVER_RESIDUAL_TREES)
    use_trees = [len(y) - LOOK_BACK >= MIN_TREE_ROWS for _, y in fitted]
    for i, rows, used in zip(smoothed, _feed_forward(fitted, model, horizon, ets, use_trees, floor=True), use_trees):
        out[i] = rows, used
    return out


def next_turnover(series: list[Series]) -> list[float | None]:
    """The turnover forecast for the month after each series; None where the fit fails."""
    return [found and round3(found[0][0][-1]) for found in _hybrid([None] * len(series), series, 1)]


def _turnovers(horizon: int):
    def fn(companies: list[int], series: list[Series]) -> list[tuple]:
        return [(cid, d, round3(e), round3(r), round3(p), found[1])
                for cid, found in zip(companies, _hybrid(companies, series, horizon)) if found for d, e, r, p in found[0]]
    return fn


def turnover_forecast_horizon(series: DataFrame, horizon: int = 1, min_history: int = TURNOVER_HORIZON_MIN_HISTORY) -> DataFrame:
    """The smoothing-plus-trees hybrid for `horizon` months, predictions floored and fed back."""
    return for_each_batch(packed_series(series, min_history, "companyId"), _turnovers(horizon), HYBRID_SCHEMA)


def turnover_forecast(series: DataFrame, min_history: int = TURNOVER_MIN_HISTORY) -> DataFrame:
    """Next-month turnover per company: (company_id, forecast_date, pred_inventory_turnover)."""
    return turnover_forecast_horizon(series, 1, min_history).select(
        F.col("companyId").alias("company_id"),
        F.col("snapshotDate").alias("forecast_date"),
        F.col("turnOverRate_pred").alias("pred_inventory_turnover"),
    )
