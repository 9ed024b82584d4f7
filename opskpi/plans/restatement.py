"""What became of a closed month: completed tasks as reported then, and as the latest snapshot has them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opskpi.operators.calendar import month_end, snapshot_dates_in
from opskpi.operators.tasks import task_normalize
from opskpi.sources.snapshots import Snapshots

MONTH = ["month_end", "task_type", "company_id"]


def closed_months(snap: Snapshots, latest: dt.date) -> dict[str, list[dt.date]]:
    """Per task table, the month-ends before `latest` on which it has rows."""
    return {kind: [d for d in snapshot_dates_in(snap.table(kind).filter(F.col("date") < F.lit(latest))) if d == month_end(d, 0)]
            for kind in ("logistics", "inventory")}


def closed_month_restatement(snap: Snapshots, latest: dt.date) -> DataFrame:
    """Per closed month, task kind and company: tasks completed in the month by its own snapshot and by `latest`.

    A task counts once per company and snapshot. One whose project changed company is withdrawn from the
    first company and added to the second. A table without rows at `latest` has all its tasks withdrawn.
    """
    months = closed_months(snap, latest)
    read = sorted({latest}.union(*months.values()))
    spark = snap.project.sparkSession
    closed = F.broadcast(spark.createDataFrame([(k, d) for k, days in months.items() for d in days], "task_type string, month_end date"))
    done = task_normalize(Snapshots(**{n: snap.table(n).filter(F.col("date").isin(read)) for n in vars(snap)})).filter(
        F.col("task_id").isNotNull() & F.col("company_id").isNotNull() & F.col("is_completed")).withColumn(
        "month_end", F.last_day(F.to_date("end_at")))
    is_latest = F.col("date") == F.lit(latest)
    pairs = done.filter(is_latest | (F.col("date") == F.col("month_end"))).join(closed, ["task_type", "month_end"]).groupBy(
        *MONTH, "task_id").agg(F.max(~is_latest).alias("then"), F.max(is_latest).alias("now"))
    return pairs.groupBy(*MONTH).agg(
        F.count_if("then").alias("closed_count"), F.count_if("now").alias("latest_count"),
        F.count_if(F.col("now") & ~F.col("then")).alias("added_later"),
        F.count_if(F.col("then") & ~F.col("now")).alias("withdrawn"))
