"""All KPIs on a few made-up rows, with results worked out by hand, and the jobs that store them."""

from __future__ import annotations

import datetime as dt

import pytest
from opskpi.plans.context import KpiRun, latest_target
from opskpi.plans.history import rebuild
from opskpi.plans.report import (
    kpi_figures, monthly_kpi_report, profile_reconciliation, snapshot_quality_audit, task_duration_histogram,
)
from opskpi.sources.snapshots import table_schema

OCT, NOV, DEC, START, END = (dt.date(2025, 10, 31), dt.date(2025, 11, 30), dt.date(2025, 12, 31),
                             dt.date(2026, 1, 1), dt.date(2026, 1, 31))


def _done(date, task_id, project, start, hours):
    end = dt.datetime.fromisoformat(start) + dt.timedelta(hours=hours)
    return date, task_id, project, f"{start} 00:00:00", "COMPLETED", end.isoformat(" ")


ROWS = {
    # Company 1 finishes project 10; project 11 has no status. Company 2 is idle.
    "project": [(d, 11, 1, None, "2025-10-01", None, None) for d in (OCT, NOV, DEC, START, END)]
    + [(d, 20, 2, "IN_PROGRESS", "2025-11-01", None, None) for d in (DEC, START, END)]
    + [(END, 10, 1, "COMPLETED", "2026-01-05", "2026-01-20", None)],
    # Earlier shipments took 10, 20, 30, 40 and 40 hours: their 80th percentile is 40.
    "logistics": [_done(OCT, 91, 11, "2025-10-02", 10), _done(OCT, 92, 11, "2025-10-03", 20), _done(NOV, 93, 11, "2025-11-02", 30),
                  _done(NOV, 94, 11, "2025-11-03", 40), _done(DEC, 95, 11, "2025-12-02", 40),
                  _done(END, 1, 10, "2026-01-02", 40), _done(END, 2, 10, "2026-01-03", 41),
                  (END, 3, 10, "2026-01-10 00:00:00", None, None)]
    + [(d, 4, 11, "2025-12-01 00:00:00", "IN_PROGRESS", None) for d in (DEC, START, END)],
    "inventory": [(d, 7, 11, "2025-12-01 00:00:00", None, None) for d in (START, END)],
    "inventory_item": [(d, line, item, 7) for d in (START, END) for line, item in ((1, 100), (2, 101))],
    # Line 50 ships 6 (an older count of 8 is repeated); line 51 was corrected downwards.
    "logistics_item": [(START, 50, 100, 4, 4.0), (START, 51, 100, 4, 9.0),
                       (END, 50, 100, 4, 10.0), (END, 50, 100, 4, 8.0), (END, 51, 100, 4, 7.0)],
    # Item 100 has no safety stock, and its row at the end is repeated.
    "item": [(START, 100, 15.0, None), (END, 100, 5.0, None), (END, 100, 5.0, None), (END, 101, 2.0, 3.0)],
}


@pytest.fixture
def frames(spark):
    return {name: spark.createDataFrame(rows, table_schema(name)) for name, rows in ROWS.items()}


def test_daily_profile(spark, frames):
    rows = {r.company_id: r for r in kpi_figures(KpiRun.from_frames(spark, frames, [END])).collect()}
    one = rows[1].asDict()
    assert one == {
        "target_date": END, "company_id": 1, "safety_stock_rate": 50.0, "shipment_lead_time_avg": 40.5,
        "shipping_completion_rate": 50.0, "project_completion_rate": 50.0, "long_term_task_rate": 50.0,
        "total_task_count": 2, "logistics_task_count": 2, "inventory_task_count": 0, "total_delayed_count": 1,
        "logistics_delayed_count": 1, "inventory_delayed_count": 0, "inventory_turnover": 0.444}
    assert set(rows) == {1, 2} and not any(list(rows[2])[2:])


def test_monthly_profile_and_reconciliation(spark, frames):
    run = KpiRun.from_frames(spark, frames, [END])
    rows = {r.company_id: tuple(r)[2:] for r in monthly_kpi_report(run).collect()}
    assert rows == {1: (0.0, 40.5, 50.0, 100.0, 50.0, 0.545), 2: (None, None, None, 0.0, None, None)}
    compared = {(r.kpi, r.company_id): r.difference for r in profile_reconciliation(run).collect()}
    assert compared["safety_stock", 1] == 50.0 and compared["project_completion", 1] == -50.0
    assert compared["long_term_task", 2] is None


def test_duration_bands(spark, frames):
    rows = task_duration_histogram(KpiRun.from_frames(spark, frames, [END])).collect()
    assert len(rows) == 21 and {(r.company_id, r.task_type, r.p80) for r in rows} == {(1, "logistics", 40.0)}
    assert {(r.band_start, r.band_end): r.task_count for r in rows if r.task_count} == {(0, 12): 1, (12, 24): 1, (24, 36): 1, (36, 48): 2}
    assert [r.band_end for r in rows if r.band_start == 240] == [None]


def test_quality_audit_counts(frames):
    found = {(r.table_name, r.date, r.issue): r.row_count for r in snapshot_quality_audit(frames).collect()}
    assert found == {("item", END, "repeated_row"): 1, ("logistics_item", END, "conflicting_line"): 1}


def test_history_rebuild_takes_up_later_rows(spark, work_dir):
    def rows(*values):
        return spark.createDataFrame(values, "companyId long, snapshotDate date, shipmentLeadTimeAvg double, turnOverRate double")

    path = f"{work_dir}/table"
    first = rebuild(spark, rows((1, OCT, 5.0, 1.0), (1, NOV, 6.0, None)), rows((1, NOV, 7.0, None)), path).collect()
    assert sorted(map(tuple, first)) == [(1, OCT, 5.0, 1.0), (1, NOV, 7.0, None)]
    # The history corrects October and gains a company; November stays as computed.
    later = rows((1, OCT, 5.5, 1.0), (1, NOV, 6.0, 2.0), (2, OCT, 9.0, None))
    for _ in range(2):
        again = rebuild(spark, later, rows((1, DEC, 8.0, 3.0)), path).collect()
        assert sorted(map(tuple, again)) == [(1, OCT, 5.5, 1.0), (1, NOV, 7.0, 2.0), (1, DEC, 8.0, 3.0), (2, OCT, 9.0, None)]


def test_latest_target_is_yesterday_in_korea():
    assert latest_target(dt.datetime(2026, 1, 31, 16, tzinfo=dt.timezone.utc)) == END
    assert latest_target(dt.datetime(2026, 1, 31, 14, tzinfo=dt.timezone.utc)) == dt.date(2026, 1, 30)
