"""Operators on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from opskpi import jobs
from opskpi.operators import forecast, smoothing, trees
from opskpi.operators.calendar import MissingSnapshotError, month_end
from opskpi.operators.series import feature_matrix
from opskpi.plans.context import KpiRun
from opskpi.plans.report import REPORT_METRICS, daily_report
from opskpi.sources.scans import MissingColumnsError
from opskpi.sources.snapshots import SNAPSHOT_TABLES, table_path, table_schema

START, MID, END = dt.date(2026, 1, 1), dt.date(2026, 1, 15), dt.date(2026, 1, 31)


@pytest.fixture
def data_dir(spark, work_dir):
    """Company 1 has projects 10 and 11, company 2 has project 20; nobody has project 30."""
    rows = {
        "project": [(END, 10, 1, "IN_PROGRESS", "2026-01-01", None, "2026-01-21"), (END, 10, 1, "IN_PROGRESS", "2026-01-01", None, "2026-01-21"),
                    (END, 11, 1, "COMPLETED", None, None, "2026-01-01"), (END, 20, 2, None, None, None, "2026-01-30"),
                    (END, 30, None, "NEW", None, None, "2026-01-02"), (START, 10, 1, None, None, None, None)],
        "logistics": [
            (END, 1, 10, "2026-01-02T03:04:05", "completed", "2026-01-03 03:04:05.500000"), (END, 2, 10, "0000-00-00 00:00:00", " COMPLETED", "N/A"),
            (END, 3, None, "2026-02-30 00:00:00", None, None), (END, None, 30, "2026-01-02", "완료", ""), (START, 1, 10, None, "new", None)],
        "inventory": [(END, 7, 20, "2026-01-05 00:00:00", "NEW", None), (END, 7, 20, "2026-01-05 00:00:00", "NEW", None)],
        "inventory_item": [(END, 1, 100, 7)],
        "logistics_item": [(END, 1, 101, 1, 10.0), (END, 1, 101, 1, 4.0), (START, 1, 101, 1, 3.0), (END, 2, 102, 2, 2.0), (START, 2, 102, 1, 5.0)],
        "item": [(END, 100, 2.0, 5.0), (END, 100, 2.0, 5.0), (END, 101, -1.0, 1.0), (END, 102, None, None), (END, 103, 9.0, 1.0), (START, 101, 4.0, 1.0)],
    }
    for table in SNAPSHOT_TABLES:
        spark.createDataFrame(rows[table], table_schema(table)).write.parquet(table_path(work_dir, table))
    return work_dir


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_snapshots_behind_a_target(spark, data_dir):
    roles = {"T": END, "M0": START, "P1": dt.date(2025, 12, 31), "P2": dt.date(2025, 11, 30), "P3": dt.date(2025, 10, 31)}
    assert _rows(jobs.snapshot_selection(spark, data_dir, [END])) == sorted([(END, r, d) for r, d in roles.items()], key=repr)
    assert {r.target_date for r in jobs.snapshot_selection(spark, data_dir).collect()} == {START, END}
    with pytest.raises(MissingSnapshotError, match="2026-01-15"):
        jobs.snapshot_selection(spark, data_dir, [END, MID])


def test_validated_scan(spark, data_dir):
    assert jobs.validated_scan(spark, data_dir, "item", ["safety_stock", "item_id"]).columns == ["safety_stock", "item_id"]
    with pytest.raises(MissingColumnsError, match="a, z"):
        jobs.validated_scan(spark, data_dir, "item", ["z", "item_id", "a"])
    with pytest.raises(FileNotFoundError):
        jobs.validated_scan(spark, f"{data_dir}/elsewhere", "item")


def test_typed_tasks(spark, data_dir):
    at = dt.datetime
    assert _rows(jobs.task_normalize(spark, data_dir)) == sorted([
        (END, "logistics", 1, 10, 1, at(2026, 1, 2, 3, 4, 5), at(2026, 1, 3, 3, 4, 5, 500_000), "COMPLETED", True),
        (END, "logistics", 2, 10, 1, None, None, " COMPLETED", False), (END, "logistics", 3, None, None, None, None, None, False),
        (END, "logistics", None, 30, None, None, None, "완료", False), (START, "logistics", 1, 10, 1, None, None, "NEW", False),
        *[(END, "inventory", 7, 20, 2, at(2026, 1, 5), None, "NEW", False)] * 2], key=repr)


def test_months_companies_stock_and_lines(spark, data_dir):
    assert {tuple(r) for r in jobs.snapshot_month(spark, data_dir).collect()} == {
        *[(t, END, "2026-01") for t in SNAPSHOT_TABLES], *[(t, START, "2026-01") for t in ("project", "logistics", "logistics_item", "item")]}
    assert _rows(jobs.active_companies(spark, data_dir)) == [(START, 1, 1), (END, 1, 2), (END, 2, 1)]
    # Item 100 belongs to company 2 (inbound), 101 and 102 to company 1 (outbound), 103 to nobody. Repeated stock rows add.
    assert _rows(jobs.company_stock(spark, data_dir)) == [(START, 1, 4.0, 1), (END, 1, -1.0, 2), (END, 2, 4.0, 1)]
    lines = jobs.line_shipped_quantity(spark, data_dir).collect()
    assert {(r.company_id, r.logistics_item_id, r.quantity_t, r.quantity_m0, r.shipped) for r in lines} == {
        (1, 1, 10.0, 3.0, 7.0), (1, 2, 2.0, 5.0, 0.0)}


def test_shortfalls_and_overdue_projects(spark, data_dir):
    assert _rows(jobs.stock_shortfall_trend(spark, data_dir)) == [(START, 1, 1, 0, 0.0), (END, 1, 2, 1, 2.0), (END, 2, 1, 1, 3.0)]
    assert _rows(jobs.overdue_projects(spark, data_dir)) == [
        (END, 10, 1, "IN_PROGRESS", dt.date(2026, 1, 21), 10, 1, 0), (END, 20, 2, None, dt.date(2026, 1, 30), 1, 0, 1)]


def test_available_snapshots(spark, data_dir):
    found = {(r.table_name, r.role): (r.snapshot_date, r.row_count, r.status) for r in jobs.snapshot_availability_check(spark, data_dir, [END]).collect()}
    assert len(found) == 6 * 2 + 3 * 3
    assert found["project", "T"] == (END, 5, "ok") and found["item", "M0"] == (START, 1, "ok")
    assert found["inventory", "M0"] == (START, 0, "error") and found["inventory", "P1"] == (dt.date(2025, 12, 31), 0, "warning")


def test_repaired_dates_leave_the_audit(spark, data_dir, tmp_path):
    out = f"{tmp_path}/audit"
    first = jobs.snapshot_quality_audit(spark, data_dir, out)
    assert {r.issue for r in first.filter(first.table_name == "item").collect()} == {"repeated_row", "bad_quantity"}
    repaired = f"{tmp_path}/repaired"
    for table in SNAPSHOT_TABLES:
        rows = spark.read.parquet(table_path(data_dir, table))
        kept = rows.limit(0) if table not in ("item", "project") else rows.distinct().filter("date = '2026-01-31'")
        (kept.filter("item_quantity > 0") if table == "item" else kept.filter("company_id > 0") if table == "project" else kept).write.parquet(
            table_path(repaired, table))
    assert {r.date for r in jobs.snapshot_quality_audit(spark, repaired, out).collect()} <= {START}


def test_report_with_forecasts(spark, data_dir):
    """Company 9 appears in a forecast only; company 1 has both forecasts."""
    lead = spark.createDataFrame([(1, 12.5), (9, 3.25)], "company_id long, pred_shipment_lead_time double")
    turn = spark.createDataFrame([(1, 0.75)], "company_id long, pred_inventory_turnover double")
    run = KpiRun.open(spark, data_dir, [START, END])
    stamp = dt.datetime(2026, 2, 1, 3, tzinfo=dt.timezone(dt.timedelta(hours=9)))
    found = {(r.companyId, r.snapshotDate): r for r in daily_report(run, lead, turn, stamp).collect()}
    assert found.keys() == {(c, d.isoformat()) for c, d in ((1, START), (9, START), (1, END), (2, END), (9, END))}
    one, nine = (found[c, "2026-01-31"].metrics for c in (1, 9))
    assert [f for f in one.asDict()] == [m for m, _ in REPORT_METRICS]
    assert (one.predShipmentLeadTime, one.predTurnOverRate, one.shipmentLeadTimeAvg, one.totalTaskCount) == (12.5, 0.75, 24.0, 1)
    assert nine.asDict() == {m: 3.25 if m == "predShipmentLeadTime" else 0 for m, _ in REPORT_METRICS}
    assert {r.calculatedAt for r in found.values()} == {"2026-02-01T03:00:00+09:00"}


def test_turnover_months_ahead_feed_on_each_other(spark):
    months = [month_end(dt.date(2023, 1, 31), k) for k in range(33)]
    y = [5 + (k % 12) / 2 + 0.05 * k + (k * 7 % 3) for k in range(30)]
    rows = [(1, d, v) for d, v in zip(months, y)] + [(2, d, 3.0) for d in months[:30]] + [(3, d, v) for d, v in zip(months[:23], y)]
    series = spark.createDataFrame(rows, "companyId long, snapshotDate date, value double")
    found = {(r.companyId, r.snapshotDate): r for r in forecast.turnover_forecast_horizon(series, 3).collect()}
    assert found.keys() == {(c, d) for c in (1, 2) for d in months[30:]}
    assert all(found[2, d].turnOverRate_pred == 3.0 for d in months[30:])

    smooth = smoothing.fit_smoothing(np.array(y))
    month_numbers = np.array([d.month for d in months], dtype=float)
    features = feature_matrix(month_numbers[:30], np.array(y))
    complete = ~np.isnan(features).any(axis=1)
    model = trees.fit(features[complete], (np.array(y) - smooth.fitted)[complete], trees.TURNOVER_RESIDUAL_TREES)
    known = list(y)
    for h, base in enumerate(smooth.forecast(3)):
        row = feature_matrix(month_numbers[:31 + h], np.array([*known, np.nan]))[-1:]
        known.append(max(0.0, base + model.predict(row)[0]))
        assert found[1, months[30 + h]].turnOverRate_pred == pytest.approx(known[-1], abs=6e-4)


def test_both_forecasts_side_by_side(spark, work_dir):
    months = [month_end(dt.date(2024, 1, 31), k) for k in range(26)]
    tables = {"leadtime_history": ("shipmentLeadTimeAvg", [(1, d.isoformat(), 8.0) for d in months[:24]]),
              "turnover_history": ("turnOverRate", [(c, d.isoformat(), 2.0) for c in (1, 2) for d in months[:25]])}
    for name, (value, rows) in tables.items():
        spark.createDataFrame(rows, f"companyId long, snapshotDate string, {value} double").write.parquet(table_path(work_dir, name))
    assert _rows(jobs.monthly_forecast_report(spark, work_dir, horizon=1)) == sorted(
        [(1, months[24], 8.0, None), (1, months[25], None, 2.0), (2, months[25], None, 2.0)], key=repr)
