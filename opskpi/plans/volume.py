"""How many tasks each company will start in the coming months, with totals that add up.

Each company and task kind is forecast on its own by damped-trend smoothing of its monthly
counts. The figures per company, per kind and overall are sums of those. Forecasts are
rounded to a binary fraction, which makes the sums exact in any order.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opskpi.operators.calendar import month_end
from opskpi.operators.forecast import spread_groups
from opskpi.operators.smoothing import fit_smoothing
from opskpi.operators.tasks import NORMALIZED_COLUMNS

STEPS_TO_ONE = 2.0**20
#: By Spark's grouping id, whose bits stand for the columns that a total leaves out.
LEVELS = {0: "company_kind", 2: "company", 4: "kind", 6: "total"}
FORECAST_SCHEMA = "company_id long, task_type string, forecast_month date, last_count long, forecast double"


def monthly_starts(tasks: DataFrame, target: dt.date) -> DataFrame:
    """Tasks started per company, kind and month (counted back from `target`'s, which is 0). Identical rows count once."""
    months_ago = (F.lit(target.year * 12 + target.month) - F.year("start_at") * 12 - F.month("start_at")).alias("months_ago")
    return tasks.select(*NORMALIZED_COLUMNS).filter(F.col("company_id").isNotNull() & F.col("start_at").isNotNull()).distinct().select(
        "company_id", "task_type", months_ago).filter(F.col("months_ago") >= 0).groupBy("company_id", "task_type", "months_ago").count()


def volume_forecast(tasks: DataFrame, target: dt.date, horizon: int = 3) -> DataFrame:
    """Expected task starts in each of the `horizon` months after `target`, a month-end.

    `tasks` are the normalised tasks of the snapshot at `target`. A company's history begins with its first task;
    later months without tasks count as 0.
    """
    def forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(int(pdf["months_ago"].max()) + 1)
        counts[-1 - pdf["months_ago"].to_numpy()] = pdf["count"]
        ahead = np.maximum(fit_smoothing(counts, seasonal=False).forecast(horizon), 0.0)
        ahead = np.rint(ahead * STEPS_TO_ONE) / STEPS_TO_ONE
        key = int(pdf["company_id"].iloc[0]), pdf["task_type"].iloc[0]
        return pd.DataFrame([(*key, month_end(target, h), int(counts[-1]), v) for h, v in enumerate(ahead, 1)],
                            columns=["company_id", "task_type", "forecast_month", "last_count", "forecast"])

    each = spread_groups(monthly_starts(tasks, target), "company_id", "task_type").groupBy("company_id", "task_type").applyInPandas(
        forecast, FORECAST_SCHEMA)
    keys = ["company_id", "task_type", "forecast_month"]
    groups = each.groupingSets([keys, [keys[0], keys[2]], [keys[1], keys[2]], [keys[2]]], *keys).agg(
        F.grouping_id().alias("left_out"), F.sum("last_count").alias("last_count"), F.sum("forecast").alias("forecast"))
    level = F.create_map(*[F.lit(v) for pair in LEVELS.items() for v in pair])[F.col("left_out").cast("int")]
    return groups.select("forecast_month", level.alias("level"), "company_id", "task_type", "last_count", "forecast")
