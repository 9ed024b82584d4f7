"""Raw CSV exports: one file per snapshot table and day, one undated file per KPI history.

    <folder>/<table>--<YYYY-MM-DD>.csv
    <folder>/<history>.csv

Columns are found by header name, in any order. Text is kept as it is, apart from
empty text, which is null. Text that is no number is null in a numeric column. A
missing file gives no rows and a warning; any other read error stops the job.

Quoted text may hold line breaks, so Spark reads each file in one task. `to_parquet`
therefore converts a set of exports once, and every other job reads the result.
"""

from __future__ import annotations

import datetime as dt
import functools
import logging
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opskpi.functions.exprs import nan_to_null
from opskpi.sources.snapshots import as_dates, table_path, table_schema

log = logging.getLogger(__name__)

CSV_OPTIONS = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "encoding": "UTF-8"}
TABLES = ("project", "logistics", "inventory", "logistics_item", "inventory_item", "item")
HISTORY_VALUES = {"leadtime_history": "shipmentLeadTimeAvg", "turnover_history": "turnOverRate"}


def _history_schema(name: str) -> T.StructType:
    return T.StructType([T.StructField("companyId", T.LongType()), T.StructField("snapshotDate", T.StringType()),
                         T.StructField(HISTORY_VALUES[name], T.DoubleType())])


def _typed(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.LongType):  # ids may be written 12.0, but 12.5 is none
        number = text.try_cast("decimal(38,6)")
        return F.when(number == F.floor(number), number.try_cast("bigint"))
    if isinstance(kind, T.DoubleType):  # a trailing d or f is no part of a number
        return F.when(~text.rlike(r"[0-9.][dDfF]\s*$"), nan_to_null(text.try_cast("double")))
    return F.nullif(text, F.lit(""))


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        raw = spark.read.options(**CSV_OPTIONS).csv(path)
    except AnalysisException as e:
        if not (e.getCondition() or "").startswith("PATH_NOT_FOUND"):
            raise
        log.warning("export not found: %s", path)
        return spark.createDataFrame([], schema)
    return raw.select(*[_typed(F.col(f.name), f.dataType).alias(f.name) for f in schema])


def read_snapshots(spark: SparkSession, folder: str, table: str, dates: Iterable[str | dt.date]) -> DataFrame:
    """The rows of a snapshot table at the given dates; `date` comes from the file names."""
    schema = table_schema(table)
    content = T.StructType([f for f in schema if f.name != "date"])
    days = [
        _read(spark, f"{folder}/{table}--{d.isoformat()}.csv", content).withColumn("date", F.lit(d)) for d in as_dates(dates)
    ]
    return functools.reduce(DataFrame.unionByName, days).select(*schema.names)


def read_history(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The rows of a KPI history."""
    return _read(spark, f"{folder}/{name}.csv", _history_schema(name))


def _all(spark: SparkSession, folder: str, dates: Iterable[str | dt.date]) -> dict[str, DataFrame]:
    dates = as_dates(dates)
    return {t: read_snapshots(spark, folder, t, dates) for t in TABLES} | {
        h: read_history(spark, folder, h) for h in HISTORY_VALUES}


def snapshot_scan(spark: SparkSession, folder: str, dates: Iterable[str | dt.date]) -> DataFrame:
    """All exports as one typed table: `table_name` and every column, null where a table lacks it."""
    tables = _all(spark, folder, dates)
    columns = list(dict.fromkeys(c for df in tables.values() for c in df.columns))
    rows = [df.withColumn("table_name", F.lit(name)) for name, df in tables.items()]
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows).select("table_name", *columns)


def to_parquet(spark: SparkSession, folder: str, data_dir: str, dates: Iterable[str | dt.date]) -> None:
    """Convert the exports into the Parquet tables that the other jobs read from `data_dir`."""
    for name, df in _all(spark, folder, dates).items():
        df.write.parquet(table_path(data_dir, name))
