"""Survival, open load, late risk and restated months against plain loops over made-up tasks."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from opskpi.operators import durations
from opskpi.operators.running import LEAST, PRODUCT, SUM, running
from opskpi.operators.tasks import NORMALIZED_COLUMNS
from opskpi.plans.restatement import closed_month_restatement
from opskpi.sources.snapshots import SNAPSHOT_TABLES, Snapshots, table_schema

T = dt.date(2026, 1, 31)
CUT = dt.datetime(2026, 2, 1)
TASKS = ("target_date date, date date, task_type string, task_id long, project_id long, company_id long, "
         "start_at timestamp_ntz, end_at timestamp_ntz, status string, is_completed boolean")


def _made_up_tasks(n: int = 400) -> list[tuple]:
    rng = random.Random(4)
    rows = []
    for i in range(n):
        start = dt.datetime(2026, 1, rng.randrange(22, 32), rng.randrange(0, 24, 6), 0, 0)
        end = start + dt.timedelta(hours=rng.choice([-1, 0, 1, 1, 2, 6, 24, 24, 30, 24 * 40]), microseconds=rng.choice([0, 0, 1]))
        done = rng.random() < 0.7
        kind, company = rng.choice(["logistics", "inventory"]), rng.choice([1, 1, 1, 2, None])
        status = "COMPLETED" if done else rng.choice(["NEW", None])
        rows.append((T, T, kind, rng.choice([i, None]), i % 9, company, start, end if done or i % 3 else None, status, done))
    no_start = (T, T, "logistics", 1, 1, 1, None, CUT, "NEW", False)
    later = (T, T, "logistics", 1, 1, 1, CUT, None, "NEW", False)
    return rows + rows[:20] + [no_start, later]


def _counted(rows) -> dict[tuple, list[tuple[dt.datetime, dt.datetime | None]]]:
    """Start and end (None: open) of the tasks that count, by company and kind."""
    found = defaultdict(list)
    for _, _, kind, _, _, company, start, end, _, done in set(rows):
        if company and start and start < CUT and (not done or (end and start < end < CUT)):
            found[company, kind].append((start, end if done else None))
    return found


@pytest.fixture
def tasks(spark):
    frame = spark.createDataFrame(_made_up_tasks(), TASKS)
    assert set(NORMALIZED_COLUMNS) < set(frame.columns)
    return durations.finished_and_open(frame)


def _survival(tasks: list) -> list[tuple[float, int, int, float]]:
    lasted = [((end or CUT) - start, end is not None) for start, end in tasks]
    share, steps = 1.0, []
    for d in sorted({d for d, done in lasted if done}):
        at_risk, finished = sum(x >= d for x, _ in lasted), sum(x == d and done for x, done in lasted)
        share *= 1 - finished / at_risk
        steps.append((d / dt.timedelta(hours=1), at_risk, finished, share))
    return steps


def test_survival_equals_a_plain_estimate(spark, tasks):
    expected = {(*key, i): step for key, group in _counted(_made_up_tasks()).items() for i, step in enumerate(_survival(group), 1)}
    found = {(r.company_id, r.task_type, r.step): (r.hours, r.at_risk, r.finished, r.share_open) for r in durations.survival(tasks).collect()}
    assert found.keys() == expected.keys() and len(found) > 20
    for key, row in found.items():
        assert row == pytest.approx(expected[key], abs=1e-12)


def test_open_load_equals_counting_at_every_moment(tasks):
    found = {(r.company_id, r.task_type, r.day): (r.started, r.finished, r.peak_open, r.open_at_end) for r in durations.open_load(tasks).collect()}
    expected = {}
    for key, group in _counted(_made_up_tasks()).items():
        starts, ends = [s for s, _ in group], [e for _, e in group if e]
        for day in {m.date() for m in starts + ends}:
            midnight, next_day = (dt.datetime.combine(day + dt.timedelta(days=k), dt.time()) for k in (0, 1))
            moments = {midnight} | {m for m in starts + ends if m.date() == day}
            open_at = [sum(s <= m and (e is None or m < e) for s, e in group) for m in moments]
            at_end = sum(s < next_day and (e is None or e >= next_day) for s, e in group)
            expected[(*key, day)] = (sum(s.date() == day for s in starts), sum(e.date() == day for e in ends), max(open_at), at_end)
    assert found == expected


def test_late_risk_equals_a_ratio_of_shares(spark, tasks):
    limits = spark.createDataFrame([(T, 1, "logistics", 24.0), (T, 2, "inventory", 0.5), (T, 1, "inventory", 2000.0)],
                                   "target_date date, company_id long, task_type string, p80 double")
    p80 = {(r.company_id, r.task_type): r.p80 for r in limits.collect()}
    groups = _counted(_made_up_tasks())
    found = durations.late_risk(tasks, limits).collect()
    assert len(found) == sum(end is None for g in groups.values() for _, end in g)
    for r in found:
        limit = p80.get((r.company_id, r.task_type))
        hours = (CUT - r.start_at) / dt.timedelta(hours=1)

        def share(x: float) -> float:
            return min([s for h, _, _, s in _survival(groups[r.company_id, r.task_type]) if h <= x + 1e-10], default=1.0)
        expected = limit and (1.0 if hours > limit else share(limit) / share(hours))
        assert (r.open_hours, r.limit_hours, r.late_risk) == (pytest.approx(hours), limit, expected and pytest.approx(expected))
    assert {r.late_risk for r in found} > {1.0, None} and any(0 < (r.late_risk or 0) < 1 for r in found)


def test_no_risk_of_passing_a_limit_that_no_task_reached(spark):
    start = dt.datetime(2026, 1, 30)
    rows = [(T, T, "logistics", 1, 1, 1, start, start + dt.timedelta(hours=47), "COMPLETED", True),
            (T, T, "logistics", 2, 1, 1, CUT - dt.timedelta(hours=5), None, "NEW", False)]
    limits = spark.createDataFrame([(T, 1, "logistics", 60.0)], "target_date date, company_id long, task_type string, p80 double")
    found = durations.late_risk(durations.finished_and_open(spark.createDataFrame(rows, TASKS)), limits).collect()
    assert [(r.task_id, r.open_hours, r.late_risk) for r in found] == [(2, 5.0, 0.0)]


def test_running_totals_with_ties(spark):
    rng = random.Random(2)
    rows = [(rng.choice("ab"), x // 10, x, rng.randrange(1, 4) / 2) for x in (rng.randrange(60) for _ in range(200))]
    frame = spark.createDataFrame(rows, "k string, block int, x int, v double")
    value = F.col("v")
    found = running(frame, ["k"], "block", "x", {"s": (SUM, value), "p": (PRODUCT, value), "m": (LEAST, value)}, {"all": value})
    for r in found.collect():
        before = [v for k, _, x, v in rows if k == r.k and x <= r.x]
        assert (r.s, r.m, r["all"]) == (sum(before), min(before), sum(v for k, *_, v in rows if k == r.k))
        assert r.p == pytest.approx(math.prod(before))


def test_restated_months(spark):
    nov, dec, jan = dt.date(2025, 11, 30), dt.date(2025, 12, 31), T

    def done(date, task, project, end, status="completed"):
        return date, task, project, "not a date", status, end

    shipments = [
        done(nov, 1, 10, "2025-11-05 00:00:00"), done(nov, 2, 10, "2025-11-06 00:00:00"), done(nov, 2, 10, "2025-11-06 00:00:00"),
        done(nov, 3, 11, "2025-11-30 23:59:59"), done(nov, 4, 10, "2025-10-31 00:00:00"), done(nov, None, 10, "2025-11-05 00:00:00"),
        done(dec, 5, 10, "2025-11-07 00:00:00"),  # late, but neither November's nor the latest snapshot has it
        done(jan, 1, 10, "2025-11-05 00:00:00"), done(jan, 3, 11, "2025-11-30 23:59:59"), done(jan, 6, 10, "2025-11-08 00:00:00"),
        done(jan, 7, 10, "2025-12-01 00:00:00"), done(jan, 8, 10, "2026-01-02 00:00:00"), done(jan, 9, 10, "2025-11-09 00:00:00", "NEW")]
    projects = [(d, p, c, None, None, None, None) for d, p, c in (
        (nov, 10, 1), (nov, 11, 1), (dec, 10, 1), (jan, 10, 1), (jan, 11, 2))]  # project 11 moves to company 2
    rows = {"project": projects, "logistics": shipments, "inventory": [done(jan, 1, 10, "2025-11-05 00:00:00")]}
    snap = Snapshots(**{t: spark.createDataFrame(rows.get(t, []), table_schema(t)) for t in SNAPSHOT_TABLES})
    found = {tuple(r)[:3]: tuple(r)[3:] for r in closed_month_restatement(snap, T).collect()}
    assert found == {
        (nov, "logistics", 1): (3, 2, 1, 2),  # 6 was added; 2 was deleted and 3 moved away
        (nov, "logistics", 2): (0, 1, 1, 0),
        (dec, "logistics", 1): (0, 1, 1, 0)}
