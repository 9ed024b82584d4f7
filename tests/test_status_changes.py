"""Status changes from landed days, with a stop in the middle. The tasks are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from opskpi import jobs
from opskpi.sources.snapshots import SNAPSHOT_TABLES, table_schema
from opskpi.streaming import snapshot_stream, status_changes

DAYS = [dt.date(2026, 1, d) for d in (1, 2, 3, 4)]
SHIPMENTS = {
    0: [(1, "NEW"), (2, "new"), (2, "Done"), (3, None), (None, "NEW"), (4, "a")],
    1: [(1, "New"), (2, "done"), (3, "x "), (5, None), (4, "a"), (4, "A")],
    2: [],  # a failed export
    3: [(1, "DONE"), (2, "done"), (2, None), (5, None), (5, None), (None, "OLD")],
}
EXPECTED = {
    ("logistics", DAYS[1], 2, "changed", "NEW", "DONE"), ("logistics", DAYS[1], 3, "changed", None, "X "),
    ("logistics", DAYS[1], 5, "added", None, None),
    ("logistics", DAYS[3], 1, "changed", "NEW", "DONE"), ("logistics", DAYS[3], 3, "removed", "X ", None),
    ("logistics", DAYS[3], 4, "removed", "A", None),
    ("inventory", DAYS[2], 9, "removed", "OPEN", None), ("inventory", DAYS[2], 8, "added", None, "OPEN"),
}


def _land(spark, landing: str, day: dt.date, **tables: list) -> None:
    for name, rows in tables.items():
        if rows:
            spark.createDataFrame(rows, table_schema(name)).drop("date").write.parquet(f"{landing}/{name}/date={day}")
    spark.createDataFrame([(day.isoformat(),)], "date string").coalesce(1).write.mode("append").json(f"{landing}/_arrivals")


def _land_tasks(spark, landing: str, at: int) -> None:
    receipts = {1: [(9, "open")], 2: [(8, "open")]}.get(at, [])
    _land(spark, landing, DAYS[at],
          logistics=[(DAYS[at], i, None, None, s, None) for i, s in SHIPMENTS[at]],
          inventory=[(DAYS[at], i, None, None, s, None) for i, s in receipts])


def test_each_change_once_across_stops(spark, work_dir, monkeypatch):
    folders = [f"{work_dir}/{n}" for n in ("landing", "output", "checkpoint")]
    _land_tasks(spark, folders[0], 0)
    assert jobs.task_status_changes(spark, *folders).count() == 0
    _land_tasks(spark, folders[0], 1)
    _land_tasks(spark, folders[0], 2)
    handle = status_changes._handle_days(*folders[:2])

    def stopped(spark, days):
        handle(spark, days)
        if DAYS[2] in days:
            raise RuntimeError("stopped after writing, before the progress was kept")

    with monkeypatch.context() as m:
        m.setattr(status_changes, "_handle_days", lambda *_: stopped)
        with pytest.raises(Exception, match="stopped after writing"):
            jobs.task_status_changes(spark, *folders)
    _land_tasks(spark, folders[0], 3)
    for _ in range(2):
        found = [tuple(r) for r in jobs.task_status_changes(spark, *folders).collect()]
        assert set(found) == EXPECTED and len(found) == len(EXPECTED)


def test_a_day_that_lands_before_its_month_start_waits_for_it(spark, work_dir):
    landing, output, checkpoint = (f"{work_dir}/{n}" for n in ("landing", "output", "checkpoint"))
    row = {"project": (1, 1, None, None, None, None), "inventory": (1, 1, None, None, None), "logistics": (1, 1, None, None, None),
           "inventory_item": (1, 1, 1), "logistics_item": (1, 1, 1, 1.0), "item": (1, 1.0, 1.0)}
    for day, handled in ((DAYS[2], set()), (DAYS[0], {DAYS[0], DAYS[2]})):
        _land(spark, landing, day, **{t: [(day, *row[t])] for t in SNAPSHOT_TABLES})
        snapshot_stream.start(spark, landing, output, checkpoint).awaitTermination()
        assert {r.target_date for r in snapshot_stream.read_output(spark, output).collect()} == handled
