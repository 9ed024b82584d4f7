"""Long-running thresholds over any range of months, from summaries that outlive the snapshots.

Per month-end, company and task kind, the positive lead times are kept as a KLL quantile sketch of
limited size. Sketches merge, so a range of months needs no lead times, only its
sketches. The result is one of the lead times; its rank is off by a few thousandths at most.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opskpi.operators.calendar import month_end, snapshot_dates_in
from opskpi.operators.sla import SLA_QUANTILE
from opskpi.plans import kpis as K
from opskpi.plans.backfill import PROGRESS_SCHEMA, finished_dates, read_or_empty
from opskpi.plans.context import KpiRun
from opskpi.sources.snapshots import as_dates

SKETCH_SIZE = 2_000  # a sketch takes about 40 kB, however many lead times it stands for
SUMMARY_SCHEMA = "company_id long, task_type string, sample_size long, sketch binary, target_date date"
WINDOW = ["first_month_end", "last_month_end"]


def add_months(spark: SparkSession, frames: Mapping[str, DataFrame], summary_dir: str,
               month_ends: Iterable[str | dt.date] | None = None) -> None:
    """Summarise the month-ends that `summary_dir` lacks; by default all on which a task table has rows."""
    if month_ends is None:
        month_ends = {d for kind in ("logistics", "inventory") for d in snapshot_dates_in(frames[kind]) if d == month_end(d, 0)}
    done = finished_dates(spark, summary_dir)
    new = [d for d in as_dates(month_ends) if d not in done]
    if not new:
        return
    lead_times = K.task_lead_times(KpiRun.from_frames(spark, frames, new, roles=["T"])).filter(F.col("lead_time") > 0)
    lead_times.groupBy("target_date", "company_id", "task_type").agg(
        F.count("*").alias("sample_size"), F.kll_sketch_agg_double("lead_time", F.lit(SKETCH_SIZE)).alias("sketch"),
    ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("target_date").parquet(f"{summary_dir}/summaries")
    spark.createDataFrame([(d,) for d in new], PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{summary_dir}/_progress")


def every_window(month_ends: Iterable[dt.date]) -> list[tuple[dt.date, dt.date]]:
    ordered = sorted(month_ends)
    return [(first, last) for i, first in enumerate(ordered) for last in ordered[i:]]


def threshold_windows(spark: SparkSession, summary_dir: str, windows: Iterable[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """sample_size and p80 per window (first and last month-end), company and kind; by default for every range of stored months.

    The number of ranges grows with the square of the number of months: name the `windows` of a long history.
    """
    windows = list(windows) if windows is not None else every_window(finished_dates(spark, summary_dir))
    asked = spark.createDataFrame(windows, ", ".join(f"{c} date" for c in WINDOW))
    summaries = read_or_empty(spark, f"{summary_dir}/summaries", spark.createDataFrame([], SUMMARY_SCHEMA).schema)
    months = asked.join(F.broadcast(summaries.select("target_date").distinct()), F.col("target_date").between(*map(F.col, WINDOW)))
    merged = summaries.join(F.broadcast(months), "target_date").groupBy(*WINDOW, "company_id", "task_type").agg(
        F.sum("sample_size").alias("sample_size"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return merged.select(*WINDOW, "company_id", "task_type", "sample_size",
                         F.kll_sketch_get_quantile_double("sketch", F.lit(SLA_QUANTILE)).alias("p80"))
