"""Outbound and inbound tasks as one typed table, and their lead times.

`logistics` rows are outbound (shipping) tasks and `inventory` rows inbound
(receiving) tasks. Both are brought to one shape with a `task_type` column so
every task KPI is a single plan over one frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opskpi.functions import exprs as X
from opskpi.operators.skew import SALT
from opskpi.sources.snapshots import Snapshots, project_companies

# Raw column names of each task kind in the daily export dialect.
TASK_COLUMNS = {
    "logistics": ("logistics_id", "logistic_created_at", "logistics_status", "logistics_completed_at"),
    "inventory": ("inventory_id", "inventory_created_at", "inventory_status", "inventory_completed_at"),
}
# Start columns in the monthly export dialect.
MONTHLY_START_COLUMNS = {"logistics": "logistic_create_at", "inventory": "inventory_create_at"}

RAW_TASK_COLUMNS = ["date", "task_type", "task_id", "project_id", "created_raw", "status_raw", "completed_raw"]
NORMALIZED_COLUMNS = [
    "date", "task_type", "task_id", "project_id", "company_id", "start_at", "end_at", "status", "is_completed",
]


def _raw(df: DataFrame, kind: str, start_col: str | None = None) -> DataFrame:
    id_col, created, status, completed = TASK_COLUMNS[kind]
    return df.select(
        "date",
        F.lit(kind).alias("task_type"),
        F.col(id_col).alias("task_id"),
        "project_id",
        F.col(start_col or created).alias("created_raw"),
        F.col(status).alias("status_raw"),
        F.col(completed).alias("completed_raw"),
    )


def raw_tasks(logistics: DataFrame, inventory: DataFrame, monthly_dialect: bool = False) -> DataFrame:
    """Both task kinds with common raw column names, repeats kept."""
    starts = MONTHLY_START_COLUMNS if monthly_dialect else {}
    return _raw(logistics, "logistics", starts.get("logistics")).unionByName(
        _raw(inventory, "inventory", starts.get("inventory"))
    )


def left_lookup(df: DataFrame, dim: DataFrame, keys: list[str], nullable_key: str) -> DataFrame:
    """Left join that spreads rows with a null key over all partitions.

    Null keys never match, and in a sort-merge join they would all hash to one
    partition. An extra join key repeats the key and holds the row's hash where
    the key is null, which scatters them while `df` is still read only once. (A
    constant on the side of `dim` would be optimised out of the join keys.)
    """
    scatter = F.coalesce(nullable_key, F.xxhash64(*df.columns))
    return df.withColumn(SALT, scatter).join(
        dim.withColumn(SALT, F.col(nullable_key)), [*keys, SALT], "left").drop(SALT)


def _typed(raw: DataFrame, status: Column) -> DataFrame:
    return raw.select(
        "date", "task_type", "task_id", "project_id", "company_id",
        X.parse_iso_timestamp("created_raw").alias("start_at"),
        X.parse_iso_timestamp("completed_raw").alias("end_at"),
        status.alias("status"),
    ).withColumn("is_completed", F.coalesce(F.col("status") == F.lit(X.COMPLETED), F.lit(False)))


def task_normalize(snap: Snapshots) -> DataFrame:
    """One typed row per task row at every date, with the owning company of that date."""
    raw = raw_tasks(snap.logistics, snap.inventory)
    with_company = left_lookup(raw, project_companies(snap.project), ["date", "project_id"], "project_id")
    return _typed(with_company, F.upper("status_raw")).select(*NORMALIZED_COLUMNS)


def monthly_dialect_status(status: str | Column) -> Column:
    """Korean completed and in-progress statuses map to their English codes; others upper-cased."""
    s = X.col(status)
    return (
        F.when(s == F.lit(X.COMPLETED_KO), F.lit(X.COMPLETED))
        .when(s == F.lit(X.IN_PROGRESS_KO), F.lit(X.IN_PROGRESS))
        .otherwise(F.upper(s))
    )


def dialect_normalize(logistics: DataFrame, inventory: DataFrame, project: DataFrame) -> DataFrame:
    """Task snapshots in the monthly export dialect, brought to task_normalize's form."""
    raw = raw_tasks(logistics, inventory, monthly_dialect=True)
    with_company = left_lookup(raw, project_companies(project), ["date", "project_id"], "project_id")
    return _typed(with_company, monthly_dialect_status("status_raw")).select(*NORMALIZED_COLUMNS)


def snapshot_lead_times(
    logistics: DataFrame,
    inventory: DataFrame,
    project: DataFrame,
    accept_korean: bool = False,
    task_types: tuple[str, ...] = ("logistics", "inventory"),
) -> DataFrame:
    """Lead times of tasks completed in their own snapshot's month, per snapshot date.

    A task counts when its status is completed, both times parse and its end
    lies in the month of the snapshot date. Identical repeated rows count once.
    Zero and negative durations are kept. Returns
    (date, task_type, company_id, task_id, lead_time).
    """
    raw = raw_tasks(logistics, inventory).filter(F.col("task_type").isin(list(task_types)))
    start = X.parse_iso_timestamp("created_raw")
    end = X.parse_iso_timestamp("completed_raw")
    done = (
        raw.filter(
            X.is_completed("status_raw", accept_korean)
            & start.isNotNull()
            & end.isNotNull()
            & X.in_month_of(end, "date")
        )
        .distinct()
        .withColumn("lead_time", X.hours_between(start, end))
    )
    companies = project_companies(project).filter(F.col("company_id").isNotNull())
    return done.join(companies, ["date", "project_id"], "inner").select(
        "date", "task_type", "company_id", "task_id", "lead_time"
    )
