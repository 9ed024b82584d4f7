"""The nightly cycle: which day it reports on, and the results table behind the dashboard.

The results table is filled from the report files, so the two can't disagree. It is partitioned by target date.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opskpi.operators import forecast
from opskpi.plans.context import latest_target
from opskpi.plans.report import COUNT_FIGURES, REPORT_METRICS
from opskpi.sources.sinks import report_paths

log = logging.getLogger(__name__)

FILE_SCHEMA = T.StructType([
    T.StructField("companyId", T.LongType()), T.StructField("snapshotDate", T.DateType()),
    T.StructField("metrics", T.StructType([
        T.StructField(metric, T.LongType() if figure in COUNT_FIGURES else T.DoubleType()) for metric, figure in REPORT_METRICS])),
    T.StructField("calculatedAt", T.StringType()),
])


def target_of(now: dt.datetime) -> dt.date:
    """The day that a run at the instant `now` reports on."""
    if now.tzinfo is None:
        raise ValueError("the instant of a run needs a time zone")
    return latest_target(now)


def turnover_with_failures_logged(series: DataFrame) -> DataFrame:
    """The turnover forecasts, trained once; each company with enough history but no forecast is logged."""
    found = forecast.turnover_forecast(series).checkpoint()
    trained = series.groupBy("companyId").count().filter(F.col("count") >= forecast.TURNOVER_MIN_HISTORY)
    failed = trained.join(found, trained["companyId"] == found["company_id"], "left_anti")
    for row in failed.toLocalIterator():
        log.warning("the turnover model of company %s failed; its report has no turnover forecast", row["companyId"])
    return found


def load_results(spark: SparkSession, output_dir: str, target: dt.date) -> DataFrame:
    """Replace the results of `target` by what its report files say; return them."""
    files = spark.read.schema(FILE_SCHEMA).json(f"{output_dir}/{report_paths(target)}")
    rows = files.select(
        F.col("snapshotDate").alias("target_date"), F.col("companyId").alias("company_id"),
        *[F.col(f"metrics.{metric}").alias(figure) for metric, figure in REPORT_METRICS], F.col("calculatedAt").alias("calculated_at"))
    table = f"{output_dir}/results"
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("target_date").parquet(table)
    return spark.read.schema(rows.schema).parquet(table).filter(F.col("target_date") == F.lit(target)).select(*rows.columns)
