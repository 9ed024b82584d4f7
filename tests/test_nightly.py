"""The nightly run: its date, its files and the results table. Company 900001's history is made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import logging
from pathlib import Path

import pytest

from opskpi import jobs
from opskpi.operators.calendar import MissingSnapshotError, month_end
from opskpi.plans.nightly import target_of

UTC = dt.timezone.utc
END = dt.date(2026, 1, 31)


def test_the_target_is_yesterday_in_korea():
    assert target_of(dt.datetime(2026, 1, 31, 14, 59, 59, tzinfo=UTC)) == dt.date(2026, 1, 30)
    assert target_of(dt.datetime(2026, 1, 31, 15, tzinfo=UTC)) == END
    with pytest.raises(ValueError):
        target_of(dt.datetime(2026, 1, 31, 15))


def test_a_night_without_its_snapshot_fails(spark, sf_tiny, work_dir):
    with pytest.raises(MissingSnapshotError):
        jobs.nightly_run(spark, sf_tiny, work_dir, dt.datetime(2026, 1, 30, 18, tzinfo=UTC))
    assert not list(Path(work_dir).iterdir())


def test_results_equal_the_report_files_and_reruns_replace_them(spark, sf_tiny, work_dir, caplog):
    data, out = f"{work_dir}/data", f"{work_dir}/out"
    Path(data).mkdir()  # a copy of the given folder would take over that it is read-only
    for table in Path(sf_tiny).iterdir():
        if table.name != "turnover_history.parquet":
            Path(data, table.name).symlink_to(table)
    hopeless = [(900_001, month_end(dt.date(2024, 1, 31), k).isoformat(), 1e300 if k % 5 else -1e300 + 2e300 * (k % 2)) for k in range(14)]
    history = spark.read.parquet(f"{sf_tiny}/turnover_history.parquet")
    history.unionByName(spark.createDataFrame(hopeless, history.schema)).coalesce(1).write.parquet(f"{data}/turnover_history.parquet")
    with caplog.at_level(logging.WARNING):
        found = {r.company_id: r for r in jobs.nightly_run(spark, data, out).collect()}
    assert [r.args for r in caplog.records if "turnover model" in r.msg] == [(900_001,)]

    files = {int(f.parent.name.split("-")[1]): json.loads(f.read_text()) for f in Path(out).glob("daily-report/company-*/report_2026-01-31.json")}
    assert files.keys() == found.keys() and 900_001 not in found
    for company, row in found.items():
        assert list(files[company]["metrics"].values()) == list(row)[2:-1]
        assert (row.target_date, row.calculated_at) == (END, "2026-02-01T03:00:00+09:00") and files[company]["calculatedAt"] == row.calculated_at

    jobs.nightly_run(spark, data, out, dt.datetime(2026, 1, 15, 18, tzinfo=UTC))
    later = jobs.nightly_run(spark, data, out, dt.datetime(2026, 1, 31, 20, tzinfo=UTC)).collect()
    assert len(later) == len(found) and {r.calculated_at for r in later} == {"2026-02-01T05:00:00+09:00"}
    table = spark.read.parquet(f"{out}/results").groupBy("target_date").count().collect()
    assert {r["target_date"] for r in table} == {dt.date(2026, 1, 15), END}
