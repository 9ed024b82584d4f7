"""Long-running task thresholds and breach flags.

The threshold of a company and task kind is the exact, linearly interpolated
80th percentile of its positive lead times over the three previous month-end
snapshots. It is computed with `exact_quantile`, which ranks only a narrow
bracket of values per group, so a company holding a large share of all tasks
never has all its durations gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opskpi.operators.quantile import exact_quantile
from opskpi.operators.skew import spread_join

SLA_QUANTILE = 0.8


def thresholds(history: DataFrame) -> DataFrame:
    """(target_date, company_id, task_type, sample_size, p80) over lead_time > 0."""
    positive = history.filter(F.col("lead_time") > 0)
    return exact_quantile(positive, ["target_date", "company_id", "task_type"], "lead_time", SLA_QUANTILE, alias="p80")


def breach_flags(tasks: DataFrame, sla: DataFrame) -> DataFrame:
    """Each task with its threshold; is_over is strict and null without a threshold."""
    keys = ["target_date", "company_id", "task_type"]
    return spread_join(tasks, sla.select(*keys, "p80"), keys, "left", spread_by=["task_id", "lead_time"]).select(
        "target_date", "task_type", "company_id", "task_id", "lead_time", "p80",
        (F.col("lead_time") > F.col("p80")).alias("is_over"),
    )
