"""Forecasts of known months see only what was known before. The series are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from opskpi import jobs
from opskpi.operators import forecast
from opskpi.operators.backtest import backtest
from opskpi.operators.calendar import month_end

SERIES = "companyId long, snapshotDate date, value double"
HOPELESS = [1e300 if k % 5 else -1e300 for k in range(27)]  # its squared errors overflow


def _series(company: int, values: list[float], skip: tuple[int, ...] = ()) -> list[tuple]:
    start = dt.date(2023, 1, 31)
    return [(company, month_end(start, k), float(v)) for k, v in enumerate(values) if k not in skip]


def _tested(spark, rows, last=3, model=forecast.next_turnover, min_history=12) -> dict:
    found = backtest(spark.createDataFrame(rows, SERIES), model, min_history, last).collect()
    assert len({(r.companyId, r.snapshotDate) for r in found}) == len(found)
    return {(r.companyId, r.snapshotDate): r for r in found}


def test_which_points_are_tested(spark):
    values = [5 + k % 4 for k in range(16)]
    rows = _series(1, values) + _series(2, values[:13]) + _series(3, values[:12]) + _series(4, values, skip=(13,))
    found = _tested(spark, rows)
    day = [d for _, d, _ in _series(1, values)]
    # Company 4 lacks a month: the point after the gap follows no known month.
    assert set(found) == {(1, day[13]), (1, day[14]), (1, day[15]), (2, day[12]), (4, day[12]), (4, day[15])}
    row = found[1, day[14]]
    assert (row.history_points, row.actual, row.last_value) == (14, values[14], values[13])


def test_predictions_equal_the_forecast_made_at_the_time(spark):
    values = [20 + 3 * (k % 12) + 0.1 * k for k in range(28)]
    rows = _series(7, values)
    for model, whole, min_history, column in (
            (forecast.next_lead_time, forecast.lead_time_forecast, 24, "pred_shipment_lead_time"),
            (forecast.next_turnover, forecast.turnover_forecast, 12, "pred_inventory_turnover")):
        found = _tested(spark, rows, 2, model, min_history)
        for k in (26, 27):
            then = whole(spark.createDataFrame(rows[:k], SERIES)).first()
            assert found[7, rows[k][1]].predicted == then[column]


def test_tested_and_later_points_never_change_a_prediction(spark):
    values = [10 + (k * 7) % 5 for k in range(20)]
    changed = values[:17] + [900.0, 0.0, 77.0]
    before, after = _tested(spark, _series(1, values)), _tested(spark, _series(1, changed))
    first = min(before)
    assert before[first].predicted == after[first].predicted and after[first].actual == 900.0


@pytest.mark.parametrize("model", [forecast.next_lead_time, forecast.next_turnover])
def test_constant_falling_and_hopeless_histories(spark, model):
    falling = [max(0.0, 60.0 - 3 * k) for k in range(27)]
    found = _tested(spark, _series(1, [4.5] * 27) + _series(2, falling) + _series(3, HOPELESS[:26]), 1, model, 24)
    predicted = {company: r.predicted for (company, _), r in found.items()}
    assert predicted[1] == 4.5
    if model is forecast.next_turnover:
        assert predicted[2] >= 0 and predicted[3] is None


def test_a_company_without_a_model_is_left_out_of_the_forecast(spark):
    rows = _series(1, [4.5] * 14) + _series(3, HOPELESS[:14])
    assert [r.company_id for r in forecast.turnover_forecast(spark.createDataFrame(rows, SERIES)).collect()] == [1]


def test_both_histories(spark, sf_tiny):
    found = jobs.forecast_backtest(spark, sf_tiny, last=1)
    assert found.columns == ["series", "companyId", "snapshotDate", "history_points", "actual", "last_value", "predicted"]
    assert {r.series for r in found.collect()} <= {"shipmentLeadTimeAvg", "turnOverRate"}
