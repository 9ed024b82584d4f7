"""How long tasks last when those still open are counted too, and how many are open at a time.

Lead times know finished tasks only, which makes slow months look fast: the slowest
tasks are the ones still missing. Here an open task counts for as long as it has
been open. Durations are compared in whole microseconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opskpi.functions.exprs import MICROS_PER_HOUR
from opskpi.operators.running import LEAST, PRODUCT, SUM, running
from opskpi.operators.skew import spread_join
from opskpi.operators.tasks import NORMALIZED_COLUMNS

KEYS = ["target_date", "company_id", "task_type"]
HOUR = int(MICROS_PER_HOUR)
EPOCH = dt.datetime(1970, 1, 1)


def _micros(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def _hours(micros: str) -> Column:
    return F.col(micros) / F.lit(MICROS_PER_HOUR)


def finished_and_open(tasks: DataFrame) -> DataFrame:
    """Tasks that were under way by the end of their target date, with `lasted` and `is_finished`.

    `tasks` are normalised tasks with a target_date. Identical rows count once. A finished task lasted from its start
    to its end; an open one has lasted until midnight at the end of the target date. Left out are tasks without a
    company or start, and finished ones that end before or at their start or after the target date.
    """
    cut = F.date_add("target_date", 1).cast("timestamp_ntz")
    start, end = F.col("start_at"), F.col("end_at")
    distinct = tasks.select("target_date", *NORMALIZED_COLUMNS).filter(F.col("company_id").isNotNull() & (start < cut)).distinct()
    counts = ~F.col("is_completed") | F.coalesce((end > start) & (end < cut), F.lit(False))
    end = F.when(F.col("is_completed"), end)
    return distinct.filter(counts).select(
        *KEYS, "task_id", "project_id", "start_at", end.alias("end_at"),
        _micros(start, F.coalesce(end, cut)).alias("lasted"), F.col("is_completed").alias("is_finished"))


def survival(tasks: DataFrame) -> DataFrame:
    """The Kaplan-Meier estimate: after each duration of a finished task, the share of tasks that last longer.

    One row per company, kind and distinct duration: step, hours, at_risk (tasks that lasted so long),
    finished (after exactly so long) and share_open. `tasks` come from `finished_and_open`.
    """
    counts = tasks.groupBy(*KEYS, "lasted").agg(
        F.count("*").alias("tasks"), F.count_if(F.col("is_finished")).alias("finished")).withColumn("hour", F.expr(f"lasted div {HOUR}"))
    ended = F.col("finished") > 0
    ranked = running(counts, KEYS, "hour", "lasted", {"so_far": (SUM, F.col("tasks")), "step": (SUM, ended.cast("long"))},
                     whole={"all_tasks": F.col("tasks")})
    steps = ranked.filter(ended).withColumn("at_risk", F.col("all_tasks") - F.col("so_far") + F.col("tasks"))
    stay = (F.col("at_risk") - F.col("finished")) / F.col("at_risk")
    return running(steps, KEYS, "hour", "lasted", {"share_open": (PRODUCT, stay)}).select(
        *KEYS, "step", _hours("lasted").alias("hours"), "at_risk", "finished", "share_open", "lasted")


def late_risk(tasks: DataFrame, limits: DataFrame) -> DataFrame:
    """The chance of each open task to run past the limit of its company and kind, given how long it has been open.

    `tasks` come from `finished_and_open`; `limits` has target_date, company_id, task_type and p80 in hours.
    The chance is 1 beyond the limit and null where there is none.
    """
    still_open = tasks.filter(~F.col("is_finished"))
    limits = limits.select(*KEYS, F.col("p80").alias("limit_hours"), F.round(F.col("p80") * MICROS_PER_HOUR).cast("long").alias("limit"))
    durations = still_open.select(*KEYS, "lasted").distinct()
    asked = durations.unionByName(limits.select(*KEYS, F.col("limit").alias("lasted"))).distinct()
    # The share that lasts longer never rises, so its latest value is the least one so far.
    points = survival(tasks).select(*KEYS, "lasted", "share_open").unionByName(asked, allowMissingColumns=True).withColumn(
        "hour", F.expr(f"lasted div {HOUR}"))
    shares = running(points, KEYS, "hour", "lasted", {"share": (LEAST, F.col("share_open"))}).filter(
        F.col("share_open").isNull()).select(*KEYS, "lasted", F.coalesce("share", F.lit(1.0)).alias("share"))
    at_limit = limits.join(shares.withColumnRenamed("lasted", "limit"), [*KEYS, "limit"]).select(
        *KEYS, "limit", "limit_hours", F.col("share").alias("share_at_limit"))
    # No share is 0 at a duration of an open task, but it can be at a limit that outlasts every task.
    risk = F.when(F.col("lasted") > F.col("limit"), 1.0).otherwise(F.try_divide("share_at_limit", "share"))
    risks = spread_join(shares, at_limit, KEYS, "left", spread_by=["lasted"]).select(*KEYS, "lasted", "limit_hours", risk.alias("late_risk"))
    return spread_join(still_open, risks, [*KEYS, "lasted"], "left", spread_by=["task_id", "project_id"]).select(
        *KEYS, "task_id", "project_id", "start_at", _hours("lasted").alias("open_hours"), "limit_hours", "late_risk")


def open_load(tasks: DataFrame) -> DataFrame:
    """Per company, kind and day with a start or an end: started, finished, peak_open and open_at_end.

    A task is open from its start until just before its end. `tasks` come from `finished_and_open`.
    """
    def moment(at: Column, started: int, finished: int) -> Column:
        return F.struct(at.alias("at"), F.lit(started).alias("started"), F.lit(finished).alias("finished"))

    def day(at: str) -> Column:  # every day begins with a moment of its own, at which the tasks of earlier days are open
        return F.to_date(at).cast("timestamp_ntz")

    start = [moment(F.col("start_at"), 1, 0), moment(day("start_at"), 0, 0)]
    end = [moment(F.col("end_at"), 0, 1), moment(day("end_at"), 0, 0)]
    moments = F.when(F.col("is_finished"), F.array(*start, *end)).otherwise(F.array(*start))
    events = tasks.select(*KEYS, F.explode(moments).alias("m")).groupBy(*KEYS, "m.at").agg(
        F.sum("m.started").alias("started"), F.sum("m.finished").alias("finished")).withColumn("hour", F.timestamp_diff("HOUR", F.lit(EPOCH).cast("timestamp_ntz"), "at"))
    change = F.col("started") - F.col("finished")
    return running(events, KEYS, "hour", "at", {"open": (SUM, change)}).groupBy(*KEYS, F.to_date("at").alias("day")).agg(
        F.sum("started").alias("started"), F.sum("finished").alias("finished"),
        F.max("open").alias("peak_open"), F.max_by("open", "at").alias("open_at_end"))
