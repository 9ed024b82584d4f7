"""Daily figures as soon as a snapshot day lands, as a restartable stream.

Landing layout (one folder per table, partitioned by snapshot day):

    landing/<table>/date=<YYYY-MM-DD>/       Parquet files of the six snapshot tables
    landing/_arrivals/*.json                 one file {"date": "YYYY-MM-DD"} per day, written last

The stream reads `_arrivals` in the order the files arrive. Days that arrive one by one are handled one by one;
of a backlog, up to DATES_PER_COMMIT days share a plan, which reads their common month-ends once. For each arrived day T whose own and month-start snapshots
have landed in every table, `foreachBatch` computes the figures of T from the landed
tables (a batch read that opens only the days T needs) and writes them to the output
table with dynamic partition overwrite. A day that arrives before its month start waits
for it: it is noted in the output folder and computed when the month start arrives. Progress lives in the checkpoint: a
restart resumes after the last committed batch, and a replayed batch rewrites
the same partition, so no date is lost or repeated.
"""

from __future__ import annotations

import datetime as dt
import logging

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from opskpi.operators.calendar import missing_inputs
from opskpi.plans.backfill import DATES_PER_COMMIT, FIGURES_SCHEMA, PROGRESS_SCHEMA, read_or_empty, write_figures
from opskpi.plans.context import KpiRun
from opskpi.plans.report import FIGURE_COLUMNS, kpi_figures
from opskpi.sources.snapshots import SNAPSHOT_TABLES, as_dates, table_schema

log = logging.getLogger(__name__)

ARRIVALS = "_arrivals"
ARRIVAL_SCHEMA = T.StructType([T.StructField("date", T.StringType())])


def landed_frames(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_or_empty(spark, f"{landing_dir}/{name}", table_schema(name))
        for name in SNAPSHOT_TABLES
    }


def _handle_days(landing_dir: str, output_dir: str) -> Callable[[SparkSession, list[dt.date]], None]:
    waiting_list = f"{output_dir}/_waiting"

    def handle(spark: SparkSession, arrived: list[dt.date]) -> None:
        waiting = {r["target_date"] for r in read_or_empty(spark, waiting_list, PROGRESS_SCHEMA).distinct().collect()}
        days = sorted({*arrived, *(d for d in waiting if d.replace(day=1) in arrived)})
        frames = landed_frames(spark, landing_dir)
        missing = missing_inputs(frames, days)
        for day, names in missing.items():
            log.warning("no figures for %s yet, nothing landed for %s", day, ", ".join(names))
        if missing:
            spark.createDataFrame([(d,) for d in missing], PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(waiting_list)
        ready = [d for d in days if d not in missing]
        if ready:
            write_figures(kpi_figures(KpiRun.from_frames(spark, frames, ready)), output_dir)
    return handle


def on_arrival(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
               handle: Callable[[SparkSession, list[dt.date]], None], available_now: bool = True,
               days_at_once: int = 1) -> StreamingQuery:
    """Call `handle` with each day that lands, in order; with `available_now` stop once every landed day is handled.

    Of a backlog, `handle` gets up to `days_at_once` days together. After a stop, the days under way are handled
    again, so `handle` must be repeatable.
    """
    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = as_dates(r["date"] for r in batch.select("date").distinct().collect() if r["date"])
        if arrived:
            handle(batch.sparkSession, arrived)

    arrivals = (
        spark.readStream.schema(ARRIVAL_SCHEMA).option("maxFilesPerTrigger", days_at_once)
        .json(f"{landing_dir}/{ARRIVALS}")
    )
    writer = arrivals.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
          available_now: bool = True) -> StreamingQuery:
    """Start the stream; with `available_now` it stops once every landed day is handled."""
    return on_arrival(spark, landing_dir, checkpoint_dir, _handle_days(landing_dir, output_dir), available_now, DATES_PER_COMMIT)


def read_output(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_or_empty(spark, f"{output_dir}/figures", FIGURES_SCHEMA).select(*FIGURE_COLUMNS)
