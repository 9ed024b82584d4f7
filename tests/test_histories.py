"""History cleaning, features and per-company forecasts on hand-built series.

The series here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from opskpi import jobs
from opskpi.operators import forecast, series, smoothing, trees
from opskpi.operators.calendar import month_end

HIST = "series string, companyId long, snapshotDate date, value double, _seq long"


def _month_ends(start: dt.date, n: int) -> list[dt.date]:
    return [month_end(start, k) for k in range(n)]


def _history(spark, rows):
    return spark.createDataFrame([("s", c, d, v, i) for i, (c, d, v) in enumerate(rows)], HIST)


def test_month_end_filter_drops_mid_month_and_keeps_last_row(spark):
    rows = [
        (1, dt.date(2025, 1, 31), 5.0),
        (1, dt.date(2025, 1, 31), 6.0),    # repeated month: later row wins
        (1, dt.date(2025, 2, 14), 9.0),    # mid-month: dropped
        (1, dt.date(2025, 2, 28), None),
        (None, dt.date(2025, 3, 31), 1.0),  # no company: dropped
        (2, None, 1.0),                    # unparsable date: dropped
    ]
    got = {(r.companyId, r.snapshotDate): r.value
           for r in series.month_end_filter(_history(spark, rows)).collect()}
    assert got == {(1, dt.date(2025, 1, 31)): 6.0, (1, dt.date(2025, 2, 28)): None}


def test_month_end_snap_moves_mid_month_and_floors(spark):
    rows = [
        (1, dt.date(2025, 1, 31), 2.0),
        (1, dt.date(2025, 2, 14), 3.0),            # moved to 2025-02-28
        (1, dt.date(2025, 3, 31), -1.0),           # floored at zero
        (1, dt.date(2025, 4, 30), float("inf")),   # dropped
        (1, dt.date(2025, 5, 31), None),           # dropped
    ]
    got = {(r.companyId, r.snapshotDate): r.value
           for r in series.month_end_snap(_history(spark, rows)).collect()}
    assert got == {(1, dt.date(2025, 1, 31)): 2.0, (1, dt.date(2025, 2, 28)): 3.0, (1, dt.date(2025, 3, 31)): 0.0}


def test_trailing_windows_of_a_long_series_are_computed_together():
    class Counted(np.ndarray):
        calls = 0

        def mean(self, *args, **kwargs):
            Counted.calls += 1
            return np.asarray(self).mean(*args, **kwargs)

    def calls(months: int) -> int:
        before = Counted.calls
        series.feature_matrix(np.ones(months), np.arange(months, dtype=float).view(Counted))
        return Counted.calls - before

    assert calls(60) == calls(20)


def test_features_match_numpy_brute_force(spark):
    rng = np.random.default_rng(7)
    dates = _month_ends(dt.date(2023, 1, 31), 20)
    rows = []
    for cid in (1, 2):
        for d, v in zip(dates, rng.gamma(3.0, 10.0, len(dates))):
            rows.append((cid, d, float(v)))
    df = spark.createDataFrame(rows, "companyId long, snapshotDate date, value double")
    got = series.features(df).toPandas().sort_values(["companyId", "snapshotDate"])
    for cid, part in got.groupby("companyId"):
        y = np.array([v for c, _, v in rows if c == cid])
        months = np.array([d.month for d in dates], dtype=float)
        want = series.feature_matrix(months, y)
        have = part[series.FEATURES].to_numpy(dtype=float)
        np.testing.assert_allclose(have, want, rtol=1e-9, equal_nan=True)


def test_smoothing_matches_a_local_fit_per_company(spark):
    dates = _month_ends(dt.date(2022, 1, 31), 30)
    rows = []
    for cid, level in ((1, 5.0), (2, 50.0)):
        for k, d in enumerate(dates):
            rows.append((cid, d, level + 0.3 * k + 2.0 * math.sin(2 * math.pi * k / 12)))
    df = spark.createDataFrame(rows, "companyId long, snapshotDate date, value double")
    got = {r.companyId: r.ets_forecast for r in forecast.smoothing_forecast(df, 1).collect()}
    for cid in (1, 2):
        y = np.array([v for c, _, v in rows if c == cid])
        assert got[cid] == pytest.approx(float(smoothing.fit_smoothing(y).forecast(1)[0]), rel=1e-12)


def test_smoothing_tracks_a_held_out_trend():
    y = np.array([10.0 + 0.5 * k for k in range(24)])
    fc = smoothing.fit_smoothing(y[:18]).forecast(6)
    assert np.max(np.abs(fc - y[18:])) < 1.5


def test_boosted_trees_beat_the_mean_on_held_out_rows():
    rng = np.random.default_rng(3)
    X = rng.uniform(-1, 1, size=(300, 3))
    y = 3 * X[:, 0] - 2 * (X[:, 1] > 0) + rng.normal(0, 0.1, 300)
    model = trees.fit(X[:240], y[:240], trees.TreeParams(n_trees=100, learning_rate=0.1, max_depth=3, seed=1))
    err = np.mean((model.predict(X[240:]) - y[240:]) ** 2)
    assert err < 0.25 * np.var(y[240:])


def test_lead_time_gate_and_horizon(spark):
    short = [(1, d, 10.0 + k) for k, d in enumerate(_month_ends(dt.date(2023, 1, 31), 23))]
    long_ = [(2, d, 10.0 + (k % 12)) for k, d in enumerate(_month_ends(dt.date(2022, 1, 31), 30))]
    df = spark.createDataFrame(short + long_, "companyId long, snapshotDate date, value double")
    got = forecast.lead_time_forecast_horizon(df, horizon=3).toPandas()
    assert set(got["companyId"]) == {2}
    assert list(got["snapshotDate"]) == [dt.date(2024, 7, 31), dt.date(2024, 8, 31), dt.date(2024, 9, 30)]
    assert got["shipmentLeadTimeAvg_pred"].between(9.0, 22.0).all()


def test_turnover_forecast_is_floored(spark):
    falling = [(3, d, max(0.0, 30.0 - 3.0 * k)) for k, d in enumerate(_month_ends(dt.date(2023, 1, 31), 14))]
    df = spark.createDataFrame(falling, "companyId long, snapshotDate date, value double")
    got = forecast.turnover_forecast(df).collect()
    assert len(got) == 1 and got[0].pred_inventory_turnover >= 0.0


def test_forecast_eligibility_counts_usable_points(spark, sf_small):
    elig = jobs.forecast_eligibility(spark, sf_small).toPandas().set_index("companyId")
    lead = jobs.lead_time_series(spark, sf_small).groupBy("companyId").count().toPandas().set_index("companyId")
    for cid, row in lead.iterrows():
        assert elig.loc[cid, "leadtime_points"] == row["count"]
        assert bool(elig.loc[cid, "lead_time_model"]) == (row["count"] >= forecast.LEAD_TIME_MIN_HISTORY)
    forecasted = {r.company_id for r in jobs.lead_time_forecast(spark, sf_small).collect()}
    assert forecasted == set(elig.index[elig["lead_time_model"]])


def test_history_scan_tolerates_a_missing_file(spark, tmp_path, sf_small):
    only_lead = tmp_path / "tables"
    only_lead.mkdir()
    spark.read.parquet(f"{sf_small}/leadtime_history.parquet").write.parquet(str(only_lead / "leadtime_history.parquet"))
    got = jobs.history_scan(spark, str(only_lead))
    assert got.select("series").distinct().collect()[0][0] == "shipmentLeadTimeAvg"
    assert got.count() == spark.read.parquet(f"{sf_small}/leadtime_history.parquet").count()


def test_the_last_row_of_the_last_file_wins(spark, work_dir):
    path = f"{work_dir}/leadtime_history.parquet"
    for name, values in (("b", [3.0] * 9 + [4.0]), ("a", [1.0, 2.0])):  # a smaller file, written later, that comes first by name
        rows = spark.createDataFrame([(1, "2025-01-31", v) for v in values], "companyId long, snapshotDate string, shipmentLeadTimeAvg double")
        rows.coalesce(1).write.parquet(f"{work_dir}/{name}")
        next(Path(work_dir, name).glob("*.parquet")).rename(Path(work_dir, f"{name}.parquet"))
    Path(path).mkdir()
    for name in "ab":
        Path(work_dir, f"{name}.parquet").rename(Path(path, f"{name}.parquet"))
    assert [r.value for r in jobs.series_month_end_filter(spark, work_dir).collect()] == [4.0]


def test_history_scan_types(spark, sf_small):
    got = jobs.history_scan(spark, sf_small)
    assert [f.dataType.simpleString() for f in got.schema.fields] == ["string", "bigint", "date", "double"]
    raw = sum(spark.read.parquet(f"{sf_small}/{n}.parquet").count() for n in ("leadtime_history", "turnover_history"))
    assert got.count() == raw
    assert got.filter(F.isnan("value")).count() == 0


def test_forecast_eligibility_lists_companies_without_usable_points(spark, sf_small, work_dir):
    """Made-up company ids: one history row each, and neither is a usable month-end value."""
    for table, company in (("leadtime_history", 900_001), ("turnover_history", 900_002)):
        history = spark.read.parquet(f"{sf_small}/{table}.parquet")
        values = {"companyId": company, "snapshotDate": "2025-03-15"}
        one = history.limit(1).select(*[
            F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in history.schema])
        one.write.parquet(f"{work_dir}/{table}.parquet")
    rows = jobs.forecast_eligibility(spark, work_dir).collect()
    assert {r.companyId for r in rows} == {900_001, 900_002}
    assert all(r.leadtime_points == 0 and not r.lead_time_model for r in rows)
