"""Report sink: one JSON file per company and date at a fixed path.

Executors write the files themselves through `pyarrow.fs` (local disk, HDFS
or object stores), each to a temporary name first and then moved into place,
so a retried task rewrites the same files and a rerun for a date replaces only
that date's files.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILE_TASKS_PER_CORE = 3
REPORT_PATH = "daily-report/company-%d/report_%s.json"


def report_paths(date: dt.date) -> str:
    """The pattern that every company's report file of `date` matches."""
    return REPORT_PATH.replace("%d", "*") % date.isoformat()


def report_payloads(report: DataFrame) -> DataFrame:
    """(companyId, path, payload) for daily report rows; the payload is the exact file content."""
    return report.select(
        "companyId",
        F.format_string(REPORT_PATH, F.col("companyId"), F.col("snapshotDate")).alias("path"),
        F.to_json(F.struct("companyId", "snapshotDate", "metrics", "calculatedAt")).alias("payload"),
    )


def _writer(output_dir: str):
    def write_partition(rows):
        import pyarrow.fs as pafs

        fs, root = pafs.FileSystem.from_uri(output_dir)
        for r in rows:
            target = posixpath.join(root, r["path"])
            fs.create_dir(posixpath.dirname(target), recursive=True)
            tmp = f"{target}.{uuid.uuid4().hex}.tmp"
            with fs.open_output_stream(tmp) as out:
                out.write(r["payload"].encode("utf-8"))
            fs.move(tmp, target)
    return write_partition


def write_report_files(payloads: DataFrame, output_dir: str) -> None:
    """Write every payload to `output_dir`/path from the executors.

    The reports are few bytes but many files, so they are dealt over the cores: adaptive execution would leave them to one task.
    """
    tasks = FILE_TASKS_PER_CORE * max(1, payloads.sparkSession.sparkContext.defaultParallelism)
    payloads.select("path", "payload").repartition(tasks, "path").foreachPartition(_writer(output_dir))
