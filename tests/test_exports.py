"""Raw CSV exports against rows worked out by hand."""

from __future__ import annotations

from pathlib import Path

import datetime as dt

from opskpi.sources import exports
from opskpi.sources.snapshots import read_table

DAY = dt.date(2026, 1, 31)


def test_typed_rows_by_header_name(spark, work_dir):
    # Made-up exports: columns out of order, junk numbers, quotes, a backslash and a line break.
    Path(work_dir, f"item--{DAY}.csv").write_text("safety_stock,item_id,extra,item_quantity\n3,12.0,x,NaN\n,7,,inf\nabc,x,,1.5\n,12.5,,\n")
    Path(work_dir, f"project--{DAY}.csv").write_text(
        "project_id,company_id,project_status,project_create_date,project_end_date,project_expected_end_date\n"
        '1,2," a ""b"" \\\nc",2026-01-01,"",\n')
    rows = exports.read_snapshots(spark, work_dir, "item", [DAY]).collect()
    assert [tuple(r) for r in rows] == [(DAY, 12, None, 3.0), (DAY, 7, float("inf"), None), (DAY, None, 1.5, None), (DAY, None, None, None)]
    scan = exports.snapshot_scan(spark, work_dir, [DAY, dt.date(2025, 12, 31)])
    assert scan.groupBy("table_name").count().count() == 2
    project = scan.filter("table_name = 'project'").first()
    assert project.project_status == ' a "b" \\\nc' and project.project_end_date is None
    exports.to_parquet(spark, work_dir, f"{work_dir}/tables", [DAY])
    assert read_table(spark, f"{work_dir}/tables", "item").count() == 4
    assert read_table(spark, f"{work_dir}/tables", "turnover_history").count() == 0
