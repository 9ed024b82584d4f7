"""Typed scans of the six ERP snapshot tables.

Each table holds every snapshot day in one dataset with a `date` column. A
scan can be limited to a set of snapshot dates: the filter is a literal `IN`
list, so it reaches the Parquet reader as a pushed filter (and prunes
partitions when the dataset is partitioned by `date`).
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opskpi.functions.exprs import nan_to_null

SNAPSHOT_TABLES = ("project", "inventory", "inventory_item", "logistics", "logistics_item", "item")

# Required columns of each snapshot table, in the order kept by validated_scan.
REQUIRED_COLUMNS = {
    "project": [
        "date", "project_id", "company_id", "project_status",
        "project_create_date", "project_end_date", "project_expected_end_date",
    ],
    "inventory": [
        "date", "inventory_id", "project_id", "inventory_created_at",
        "inventory_status", "inventory_completed_at",
    ],
    "logistics": [
        "date", "logistics_id", "project_id", "logistic_created_at",
        "logistics_status", "logistics_completed_at",
    ],
    "inventory_item": ["date", "inventory_item_id", "item_id", "inventory_id"],
    "logistics_item": [
        "date", "logistics_item_id", "item_id", "logistics_id", "logistics_processed_quantity",
    ],
    "item": ["date", "item_id", "item_quantity", "safety_stock"],
}

_TYPES = {
    "date": T.DateType(),
    "logistics_processed_quantity": T.DoubleType(),
    "item_quantity": T.DoubleType(),
    "safety_stock": T.DoubleType(),
}
_TEXT = {
    "project_status", "project_create_date", "project_end_date", "project_expected_end_date",
    "inventory_created_at", "inventory_status", "inventory_completed_at",
    "logistic_created_at", "logistics_status", "logistics_completed_at",
}


def table_schema(name: str) -> T.StructType:
    """The typed schema of a snapshot table: ids bigint, export text string, quantities double."""
    fields = []
    for c in REQUIRED_COLUMNS[name]:
        t = _TYPES.get(c) or (T.StringType() if c in _TEXT else T.LongType())
        fields.append(T.StructField(c, t))
    return T.StructType(fields)


# Columns whose NaN is turned into null at ingest (Spark orders NaN above every number).
_FLOAT_COLUMNS = {
    "logistics_item": ["logistics_processed_quantity"],
    "item": ["item_quantity", "safety_stock"],
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def as_dates(values: Iterable[str | dt.date]) -> list[dt.date]:
    out = []
    for v in values:
        out.append(v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v)))
    return sorted(set(out))


@dataclass(frozen=True)
class Snapshots:
    """The six snapshot tables as lazy DataFrames with typed, NaN-free columns."""

    project: DataFrame
    inventory: DataFrame
    inventory_item: DataFrame
    logistics: DataFrame
    logistics_item: DataFrame
    item: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, dates: Iterable[str | dt.date] | None = None) -> "Snapshots":
        return cls.from_frames({n: read_table(spark, data_dir, n) for n in SNAPSHOT_TABLES}, dates)

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame], dates: Iterable[str | dt.date] | None = None) -> "Snapshots":
        wanted = as_dates(dates) if dates is not None else None
        out = {}
        for name in SNAPSHOT_TABLES:
            df = frames[name].select(*REQUIRED_COLUMNS[name])
            for c in _FLOAT_COLUMNS.get(name, []):
                df = df.withColumn(c, nan_to_null(F.col(c).cast("double")))
            if wanted is not None:
                df = df.filter(F.col("date").isin(wanted))
            out[name] = df
        return cls(**out)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def distinct_projects(project: DataFrame) -> DataFrame:
    """One project row per (date, project_id): rows equal in those keys are copies."""
    return project.dropDuplicates(["date", "project_id"])


def project_companies(project: DataFrame) -> DataFrame:
    """(date, project_id, company_id) for project rows that name a company."""
    return (
        distinct_projects(project.filter(F.col("project_id").isNotNull()))
        .select("date", "project_id", "company_id")
    )
