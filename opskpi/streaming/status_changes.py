"""Added, removed and changed tasks as soon as a day's snapshot lands, as a restartable stream.

The landing folder is laid out as for the snapshot stream; only the two task tables are read. Each
day is compared with the latest earlier day on which the same table has rows, so a failed export
removes nothing. Both days are read once and meet in a single aggregation by task id. Days must land in date order.

The changes of a day fill one partition of the output table. A day that is
handled again after a stop writes the same partition again, so no change is lost or repeated.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opskpi.operators.calendar import snapshot_dates_in
from opskpi.operators.tasks import TASK_COLUMNS
from opskpi.plans.backfill import read_or_empty
from opskpi.sources.snapshots import table_schema
from opskpi.streaming.snapshot_stream import on_arrival

CHANGE_COLUMNS = ["task_type", "date", "task_id", "change", "previous_status", "status"]
CHANGES_SCHEMA = "task_type string, task_id long, change string, previous_status string, status string, date date"


def changes_between(tasks: DataFrame, kind: str, before: dt.date, day: dt.date) -> DataFrame:
    """Tasks of one kind that differ between two snapshots; status texts are compared in upper case.

    Rows without a task id are ignored. Of several rows of a task, the greatest status text counts.
    """
    id_column, _, status, _ = TASK_COLUMNS[kind]

    def at(date: dt.date, value: Column) -> Column:
        return F.max(F.when(F.col("date") == F.lit(date), value))

    upper, present = F.upper(status), F.lit(True)
    both = tasks.filter(F.col("date").isin([before, day]) & F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("task_id")).agg(
        at(before, upper).alias("previous_status"), at(day, upper).alias("status"),
        at(before, present).alias("was_there"), at(day, present).alias("is_there"))
    change = F.when(F.col("was_there").isNull(), "added").when(F.col("is_there").isNull(), "removed").when(
        ~F.col("previous_status").eqNullSafe(F.col("status")), "changed")
    return both.select(F.lit(kind).alias("task_type"), F.lit(day).alias("date"), "task_id", change.alias("change"),
                       "previous_status", "status").filter(F.col("change").isNotNull())


def _handle_days(landing_dir: str, output_dir: str) -> Callable[[SparkSession, list[dt.date]], None]:
    def handle(spark: SparkSession, arrived: list[dt.date]) -> None:
        found = []
        for kind in TASK_COLUMNS:
            tasks = read_or_empty(spark, f"{landing_dir}/{kind}", table_schema(kind))
            dates = snapshot_dates_in(tasks.filter(F.col("date") <= F.lit(max(arrived))))
            found += [changes_between(tasks, kind, before, day) for before, day in zip(dates, dates[1:]) if day in arrived]
        if found:
            functools.reduce(DataFrame.unionByName, found).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").partitionBy("date").parquet(f"{output_dir}/changes")
    return handle


def start(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream; with `available_now` it stops once every landed day is handled."""
    return on_arrival(spark, landing_dir, checkpoint_dir, _handle_days(landing_dir, output_dir), available_now)


def read_changes(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = spark.createDataFrame([], CHANGES_SCHEMA).schema
    return read_or_empty(spark, f"{output_dir}/changes", schema).select(*CHANGE_COLUMNS)
