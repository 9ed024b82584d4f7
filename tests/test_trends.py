"""Threshold windows, item sets, history levels and volume forecasts on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from opskpi import jobs
from opskpi.operators import baskets, levels
from opskpi.operators.calendar import MissingSnapshotError, month_end
from opskpi.plans import threshold_windows as windows
from opskpi.plans.context import KpiRun
from opskpi.plans.kpis import stock_cover_days
from opskpi.plans.volume import volume_forecast
from opskpi.sources.snapshots import SNAPSHOT_TABLES, table_schema

END = dt.date(2026, 1, 31)


# ------------------------------------------------------------ threshold windows

def _finished(day: dt.date, n: int, seed: int) -> tuple[list[tuple], list[float]]:
    rng = random.Random(seed)
    hours = [rng.choice([0, 5, round(rng.lognormvariate(3, 1), 2)]) for _ in range(n)]
    start = dt.datetime(day.year, day.month, 1)
    text = [(start + dt.timedelta(hours=h)).isoformat(" ") for h in hours]
    late = [h for h, end in zip(hours, text) if h > 0 and end[:7] == day.isoformat()[:7]]
    return [(day, i, 1, start.isoformat(" "), "COMPLETED", end) for i, end in enumerate(text)], late


def test_windows_come_from_stored_summaries(spark, work_dir):
    months = [month_end(END, -k) for k in (2, 1, 0)]
    made = {day: _finished(day, n, seed) for seed, (day, n) in enumerate(zip(months, (7000, 3, 4000)))}
    for day, (shipments, _) in made.items():  # older snapshots are gone when the next month is added
        rows = {"logistics": shipments, "project": [(day, 1, 5, None, None, None, None)]}
        frames = {t: spark.createDataFrame(rows.get(t, []), table_schema(t)) for t in SNAPSHOT_TABLES}
        windows.add_months(spark, frames, work_dir)
        windows.add_months(spark, frames, work_dir)
    found = {(r.first_month_end, r.last_month_end): r for r in windows.threshold_windows(spark, work_dir).collect()}
    assert len(found) == 6
    for (first, last), row in found.items():
        hours = [h for day in months if first <= day <= last for h in made[day][1]]
        assert (row.company_id, row.task_type, row.sample_size) == (5, "logistics", len(hours))
        assert min(abs(row.p80 - h) for h in hours) < 1e-9
        assert sum(h <= row.p80 + 1e-9 for h in hours) >= 0.79 * len(hours) and sum(h >= row.p80 - 1e-9 for h in hours) >= 0.19 * len(hours)


# ----------------------------------------------------------- items shipped together

def test_item_sets_equal_counting_every_subset(spark):
    rng = random.Random(9)
    tasks = {t: {1 if rng.random() < 0.4 else 2, *(rng.randrange(3, 15) for _ in range(rng.randrange(5)))} for t in range(300)}
    rows = [(t, i) for t, items in tasks.items() for i in items for _ in range(1 + i % 2)] + [(None, 1), (None, 3)] * 50
    counts = defaultdict(int)
    for items in tasks.values():
        for size in range(1, len(items) + 1):
            for s in itertools.combinations(sorted(items), size):
                counts[s] += 1
    for share in (1 / 2000, 0.02):
        least = max(2, math.ceil(300 * share))
        found = {tuple(r["items"]): r for r in baskets.shipped_together(spark.createDataFrame(rows, "logistics_id long, item_id long"), share).collect()}
        assert found.keys() == {s for s, n in counts.items() if len(s) > 1 and n >= least} and len(found) > 20
        for s, r in found.items():
            assert (r.item_count, r.task_count) == (len(s), counts[s])
            assert r.lift == pytest.approx(counts[s] / 300 / math.prod(counts[i,] / 300 for i in s))


def test_no_item_sets(spark):
    lines = spark.createDataFrame([(1, 1), (2, 2), (None, 3)], "logistics_id long, item_id long")
    assert baskets.shipped_together(lines).count() == baskets.shipped_together(lines.limit(0)).count() == 0


# ------------------------------------------------------------------- levels

def _cost(y: np.ndarray, cuts: tuple[int, ...]) -> float:
    price = 3 * np.mean(np.diff(y) ** 2) / 2 * math.log(len(y))
    return sum(((part - part.mean()) ** 2).sum() for part in np.split(y, cuts)) + price * len(cuts)


def test_cuts_equal_trying_all_of_them():
    rng = np.random.default_rng(6)
    cut = 0
    for n, shifts in ((23, [0, 9]), (24, [0, 9]), (30, [0, 0]), (40, [0, 5, 1]), (47, [3, 0, 4])):
        y = np.concatenate([rng.normal(s, 1.0, len(p)) for s, p in zip(shifts, np.array_split(np.arange(n), len(shifts)))])
        ways = [c for k in range(3) for c in itertools.combinations(range(12, n - 11), k) if all(b - a >= 12 for a, b in zip(c, c[1:]))]
        best = min(ways, key=lambda c: _cost(y, c)) if n >= 24 else ()
        assert levels.best_cuts(y) == levels.best_cuts(7 - 3 * y) == best
        cut += len(best)
    assert cut >= 3
    assert levels.best_cuts(np.full(48, 0.1)) == ()


def test_levels_cover_every_month(spark):
    months = [month_end(dt.date(2022, 1, 31), k) for k in range(30)]
    rows = [(1, d, 5.0 if k < 14 else 9.0) for k, d in enumerate(months)] + [(2, months[0], 3.0)]
    found = sorted(map(tuple, levels.levels(spark.createDataFrame(rows, "companyId long, snapshotDate date, value double")).collect()))
    assert found == [(1, months[0], months[13], 14, 5.0, None), (1, months[14], months[29], 16, 9.0, 4.0), (2, months[0], months[0], 1, 3.0, None)]


# ------------------------------------------------------------------- volume

def _volumes(spark, per_month) -> dict:
    rows = []
    for (company, kind), counts in per_month.items():
        for back, n in enumerate(reversed(counts)):
            day = month_end(END, -back).replace(day=1)
            rows += [(END, kind, i, 1, company, dt.datetime(day.year, day.month, 1), None, None, False) for i in range(n)]
    schema = ("date date, task_type string, task_id long, project_id long, company_id long, start_at timestamp_ntz, "
              "end_at timestamp_ntz, status string, is_completed boolean")
    tasks = spark.createDataFrame(rows + rows[:5] + [(END, "logistics", 1, 1, None, dt.datetime(2026, 1, 1), None, None, False)], schema)
    found = volume_forecast(tasks, END).collect()
    result = {(r.forecast_month, r.level, r.company_id, r.task_type): (r.last_count, r.forecast) for r in found}
    assert len(result) == len(found)
    return result


def test_volumes_add_up(spark):
    months = [month_end(END, h) for h in (1, 2, 3)]
    found = _volumes(spark, {(1, "logistics"): [4] * 30, (1, "inventory"): [7, 0, 0, 9, 1], (2, "logistics"): [3, 5, 7, 9]})
    assert len(found) == 3 * (3 + 2 + 2 + 1)
    for m in months:
        one, two, three = (found[m, "company_kind", *key] for key in ((1, "logistics"), (1, "inventory"), (2, "logistics")))
        assert one == (4, 4.0) and two[1] >= 0 and three[1] > 9
        assert found[m, "company", 1, None] == (5, one[1] + two[1]) and found[m, "company", 2, None] == three
        assert found[m, "kind", None, "logistics"] == (13, one[1] + three[1]) and found[m, "kind", None, "inventory"] == two
        assert found[m, "total", None, None] == (14, one[1] + two[1] + three[1])


@pytest.mark.parametrize("months", [1, 2, 11, 26, 40])
def test_constant_and_rising_volumes(spark, months):
    found = _volumes(spark, {(1, "logistics"): [3] * months, (2, "inventory"): [2 + 2 * k for k in range(months)]})
    assert all(v == (3, 3.0) for (_, level, company, _), v in found.items() if company == 1)
    if months > 1:
        assert all(forecast > last for (*_, company, _), (last, forecast) in found.items() if company == 2)


# --------------------------------------------------------------- days of stock

def test_days_of_stock(spark, sf_tiny):
    start = END.replace(day=1)
    rows = {
        "project": [(END, 1, 5, None, None, None, None)], "inventory": [(END, 1, 1, None, None, None)],
        "inventory_item": [(END, i, i, 1) for i in (1, 2, 3, 4)],
        # Item 1: line 1 ships 50 (an older count is repeated), line 2 was corrected downwards, line 3 is gone. Item 2 ships 10 on a new line.
        "logistics_item": [(start, 1, 1, 1, 10.0), (END, 1, 1, 1, 60.0), (END, 1, 1, 1, 20.0), (start, 2, 1, 1, 9.0), (END, 2, 1, 1, 4.0),
                           (start, 3, 1, 1, 1.0), (END, 4, 2, 1, 10.0), (END, 5, 3, 1, None), (END, 6, 1, 2, 10.0)],
        "item": [(END, 1, 100.0, 20.0), (END, 1, 100.0, 20.0), (END, 2, 1.0, 5.0), (END, 3, None, None), (END, 9, 1.0, 1.0)],
    }
    frames = {t: spark.createDataFrame(rows.get(t, []), table_schema(t)) for t in SNAPSHOT_TABLES}
    found = {r.item_id: tuple(r)[2:] for r in stock_cover_days(KpiRun.from_frames(spark, frames, [END])).collect()}
    assert found == {1: (5, 100.0, 20.0, 60.0, 2.0, 40.0), 2: (5, 1.0, 5.0, 10.0, 10 / 30, 0.0), 3: (5, 0.0, 0.0, 0.0, 0.0, None)}
    first = {t: df.filter(df.date == F.lit(END)).withColumn("date", F.lit(start)) for t, df in frames.items()}
    found = stock_cover_days(KpiRun.from_frames(spark, first, [start])).collect()
    assert {(r.item_id, r.shipped_quantity, r.daily_use, r.days_left) for r in found} == {(i, 0.0, None, None) for i in (1, 2, 3)}
    with pytest.raises(MissingSnapshotError):
        jobs.stock_cover_days(spark, sf_tiny, ["2025-10-31"])
