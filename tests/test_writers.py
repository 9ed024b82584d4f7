"""Jobs that write: report files, the resumable backfill, the quality audit."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from pyspark.sql import functions as F

from opskpi import jobs
from opskpi.sources import sinks


def test_report_files_land_per_company_and_reruns_replace_them(spark, sf_tiny, work_dir):
    payloads = jobs.report_sink(spark, sf_tiny, output_dir=work_dir).collect()
    assert payloads
    files = sorted(Path(work_dir).rglob("report_*.json"))
    assert len(files) == len(payloads)
    for row in payloads:
        path = Path(work_dir) / row.path
        assert path.parent.name == f"company-{row.companyId}"
        doc = json.loads(path.read_text(encoding="utf-8"))
        assert doc["companyId"] == row.companyId and doc["snapshotDate"] == "2026-01-31"
    jobs.report_sink(spark, sf_tiny, output_dir=work_dir)
    assert sorted(Path(work_dir).rglob("report_*.json")) == files
    assert not list(Path(work_dir).rglob("*.tmp"))


def test_report_files_are_written_by_many_tasks(spark, work_dir, monkeypatch):
    def note_task(output_dir):
        def write(rows):
            from pyspark import TaskContext

            if list(rows):
                Path(output_dir, str(TaskContext.get().partitionId())).touch()
        return write

    monkeypatch.setattr(sinks, "_writer", note_task)
    reports = spark.range(200).coalesce(1).select(F.format_string("company-%d", "id").alias("path"), F.lit("{}").alias("payload"))
    sinks.write_report_files(reports, work_dir)
    assert len(list(Path(work_dir).iterdir())) >= spark.sparkContext.defaultParallelism


def test_backfill_equals_single_date_runs_and_resumes(spark, sf_tiny, work_dir):
    first = ["2026-01-15"]
    jobs.kpi_backfill(spark, sf_tiny, output_dir=work_dir, targets=first)
    table = jobs.kpi_backfill(spark, sf_tiny, output_dir=work_dir, targets=["2026-01-15", "2026-01-31"], batch_size=1)
    assert table.groupBy("target_date", "company_id").count().filter(F.col("count") > 1).count() == 0
    for t in ("2026-01-15", "2026-01-31"):
        day = dt.date.fromisoformat(t)
        stored = {r.company_id: r.long_term_task_rate for r in table.filter(F.col("target_date") == day).collect()}
        direct = {r.company_id: r.long_term_task_rate for r in jobs.long_term_task_rate(spark, sf_tiny, [t]).collect()}
        assert stored == direct


def test_quality_audit_counts_are_positive_and_keyed(spark, sf_tiny, work_dir):
    audit = jobs.snapshot_quality_audit(spark, sf_tiny, output_dir=work_dir)
    assert audit.filter(F.col("row_count") <= 0).count() == 0
    assert audit.groupBy("table_name", "date", "issue").count().filter(F.col("count") > 1).count() == 0
