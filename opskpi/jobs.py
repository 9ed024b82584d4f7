"""Ready-to-run queries: each takes a Spark session and the folder holding the
tables, and returns a lazy DataFrame.

The folder holds one Parquet dataset per table (`{name}.parquet`). Parameters
default to the month-end 2026-01-31; pass `targets` to compute any set of
snapshot dates in one plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opskpi.functions import exprs as X
from opskpi.operators import backtest as backtest_ops
from opskpi.operators import baskets as basket_ops
from opskpi.operators import calendar as calendar_ops
from opskpi.operators import durations as duration_ops
from opskpi.operators import forecast as forecast_ops
from opskpi.operators import levels as level_ops
from opskpi.operators import ownership as ownership_ops
from opskpi.operators import series as series_ops
from opskpi.operators import smoothing as smoothing_ops
from opskpi.operators import stock as stock_ops
from opskpi.operators import tasks as tasks_ops
from opskpi.operators.calendar import snapshot_dates_in
from opskpi.plans import archive as archive_plans
from opskpi.plans import backfill as backfill_plans
from opskpi.plans import history as history_plans
from opskpi.plans import kpis as K
from opskpi.plans import nightly as nightly_plans
from opskpi.plans import report as report_plans
from opskpi.plans import restatement as restatement_plans
from opskpi.plans import tenants as tenant_plans
from opskpi.plans import threshold_windows as window_plans
from opskpi.plans import volume as volume_plans
from opskpi.plans.context import DEFAULT_TARGET, KST, KpiRun
from opskpi.sources import scans as scan_ops
from opskpi.sources import sinks
from opskpi.sources.workdir import job_dir
from opskpi.streaming import snapshot_stream as stream_ops
from opskpi.streaming import status_changes as status_stream
from opskpi.sources.snapshots import (
    REQUIRED_COLUMNS, SNAPSHOT_TABLES, Snapshots, as_dates, read_table, table_path,
)

HISTORY_SCHEMA = T.StructType([
    T.StructField("series", T.StringType()),
    T.StructField("companyId", T.LongType()),
    T.StructField("snapshotDate", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("_seq", T.LongType()),
])
QUALITY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("issue", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("date", T.DateType()),
])

Targets = Iterable[str | dt.date] | None
#: The night on which DEFAULT_TARGET is reported.
DEFAULT_RUN = dt.datetime(2026, 1, 31, 18, tzinfo=dt.timezone.utc)


def _run(spark: SparkSession, data_dir: str, targets: Targets) -> KpiRun:
    return KpiRun.open(spark, data_dir, targets if targets is not None else [DEFAULT_TARGET])


# ------------------------------------------------------------ daily profile

def safety_stock_rate(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """Share of each company's owned items whose stock meets the safety stock."""
    return K.safety_stock_rate(_run(spark, data_dir, targets))


def shipment_lead_time(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """Mean hours of each company's shipments completed in the month to date."""
    return K.shipment_lead_time(_run(spark, data_dir, targets)).select(
        "target_date", "company_id", "shipment_lead_time_avg_hours", "completed_count"
    )


def shipping_completion_rate(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """Share of the shipments due this month that were completed this month."""
    return K.shipping_completion_rate(_run(spark, data_dir, targets))


def project_completion_rate(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """Share of the projects due this month that were completed this month."""
    return K.project_completion_rate(_run(spark, data_dir, targets))


def long_term_task_rate(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """Share of tasks completed this month above the company's historical 80th percentile."""
    return K.long_term_task_rate(_run(spark, data_dir, targets))


def inventory_turnover(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """Month-to-date shipped quantity over the average of month-start and current stock."""
    return K.inventory_turnover(_run(spark, data_dir, targets))


# ----------------------------------------------------------- shared operators

def snapshot_selection(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """The snapshot date of each input role (T, M0, P1-P3) per target date.

    Fails when the stock table has no rows at a target date. Targets default
    to every snapshot date of the stock table.
    """
    item = read_table(spark, data_dir, "item")
    chosen = as_dates(targets) if targets is not None else snapshot_dates_in(item)
    return calendar_ops.snapshot_selection(item, spark, chosen)


def task_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both task kinds of every snapshot in one typed table with the owning company."""
    return tasks_ops.task_normalize(Snapshots.read(spark, data_dir))


def snapshot_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month (YYYY-MM of the latest date) each snapshot of each table reports on."""
    parts = [
        read_table(spark, data_dir, name).groupBy("date").agg(F.max("date").alias("_latest"))
        .select(F.lit(name).alias("table_name"), "date", X.month_label("_latest").alias("month"))
        for name in SNAPSHOT_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def item_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """One owning company and project per item and snapshot date."""
    return ownership_ops.item_ownership(Snapshots.read(spark, data_dir)).select(*ownership_ops.OWNERSHIP_COLUMNS)


def item_ownership_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ownership as inventory turnover uses it: the last outbound line may leave an item unowned."""
    return ownership_ops.item_ownership_turnover(Snapshots.read(spark, data_dir)).select(
        *ownership_ops.OWNERSHIP_COLUMNS
    )


def task_lead_times(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """Lead time in hours of every task completed in the target month."""
    return K.task_lead_times(_run(spark, data_dir, targets))


def historical_lead_times(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """Lead times of tasks completed in each of the three previous month-ends, from their own snapshots."""
    return K.historical_lead_times(_run(spark, data_dir, targets))


def sla_thresholds(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """Per company and task kind, the exact 80th percentile of positive historical lead times."""
    return K.sla_thresholds(_run(spark, data_dir, targets)).select(
        "target_date", "company_id", "task_type", "sample_size", "p80"
    )


def sla_breach_flags(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """Each task completed in the target month with its threshold and a strict breach flag."""
    return K.sla_breach_flags(_run(spark, data_dir, targets))


def shipping_completion_cohort(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """The shipments each company had to finish this month and whether each was finished."""
    return K.shipping_completion_cohort(_run(spark, data_dir, targets))


def project_completion_cohort(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """The projects each company had to finish this month and whether each was finished."""
    return K.project_completion_cohort(_run(spark, data_dir, targets))


def line_shipped_quantity(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """Quantity each outbound line shipped since the first of the month."""
    return K.turnover_lines(_run(spark, data_dir, targets))


def company_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock on hand per owning company in every snapshot."""
    snap = Snapshots.read(spark, data_dir)
    return stock_ops.company_stock(snap.item, ownership_ops.item_ownership_turnover(snap)).select(
        "date", "company_id", "stock", "item_count"
    )


def safety_stock_item_flags(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """Each owned item's stock against its safety stock, with both profiles' secured flags."""
    return K.safety_stock_items(_run(spark, data_dir, targets))


def stock_cover_days(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """How many days each owned item's stock lasts before it falls to the safety stock. Fails when an input has no rows."""
    run = _run(spark, data_dir, targets)
    calendar_ops.require_inputs({n: run.base.table(n) for n in SNAPSHOT_TABLES}, run.targets, month_start=["logistics_item"])
    return K.stock_cover_days(run)


def active_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with projects on each snapshot date, which the task report always lists."""
    return K.active_companies(read_table(spark, data_dir, "project"))


# ------------------------------------------------------------ monthly profile

def _monthly(df: DataFrame, value: str, alias: str | None = None) -> DataFrame:
    return df.select(X.month_label("target_date").alias("month"), "company_id", F.col(value).alias(alias or value))


def safety_stock_rate_monthly(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """Share of owned items whose present quantity meets a present safety stock."""
    return _monthly(K.safety_stock_rate(_run(spark, data_dir, targets), K.MONTHLY), "safety_stock_rate",
                    "safety_stock_rate_monthly")


def shipment_lead_time_monthly(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """Unrounded mean shipment lead time of the month, negative durations included."""
    return _monthly(K.shipment_lead_time(_run(spark, data_dir, targets), K.MONTHLY), "shipment_lead_time_avg_hours",
                    "shipment_lead_time")


def shipping_completion_rate_monthly(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """Shipping completion rate with the monthly export's status words."""
    return _monthly(K.shipping_completion_rate(_run(spark, data_dir, targets), K.MONTHLY), "shipping_completion_rate")


def project_completion_rate_monthly(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """Project completion rate carrying over only projects in progress at the previous month-end."""
    return _monthly(K.project_completion_rate(_run(spark, data_dir, targets), K.MONTHLY), "project_completion_rate")


def long_term_task_rate_monthly(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """Share of long-running tasks, for companies that completed a task in the month."""
    return _monthly(K.long_term_task_rate(_run(spark, data_dir, targets), K.MONTHLY), "long_term_task_rate")


def inventory_turnover_monthly(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """Turnover crediting shipments to the shipping project's company; null for zero average stock."""
    return _monthly(K.inventory_turnover(_run(spark, data_dir, targets), K.MONTHLY), "inventory_turnover",
                    "turnover_monthly")


# ------------------------------------------------------------------ histories

def history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both KPI histories as one typed long table; a missing file gives no rows for its series."""
    return series_ops_history(spark, data_dir).drop("_seq")


def series_ops_history(spark: SparkSession, data_dir: str, names: Iterable[str] | None = None) -> DataFrame:
    names = list(names) if names is not None else list(series_ops.HISTORIES)
    parts = []
    for name in names:
        df = series_ops.read_history(spark, table_path(data_dir, name), series_ops.HISTORIES[name])
        if df is not None:
            parts.append(df)
    if not parts:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _history(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return series_ops_history(spark, data_dir, [name])


def series_month_end_filter(spark: SparkSession, data_dir: str, history: str = "leadtime_history") -> DataFrame:
    """One row per company and month-end of a history; rows dated mid-month are dropped."""
    return series_ops.month_end_filter(_history(spark, data_dir, history)).select("companyId", "snapshotDate", "value")


def series_month_end_snap(spark: SparkSession, data_dir: str) -> DataFrame:
    """One non-negative turnover value per company and month, mid-month rows moved to the month-end."""
    return series_ops.month_end_snap(_history(spark, data_dir, "turnover_history")).select(
        "companyId", "snapshotDate", "value"
    )


def lead_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = series_ops.month_end_filter(_history(spark, data_dir, "leadtime_history"))
    return hist.filter(F.col("value").isNotNull())


def series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven forecast features of each company's monthly lead-time series."""
    return series_ops.features(lead_time_series(spark, data_dir))


def lead_time_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-month shipment lead time per company from one boosted-tree model per company."""
    return forecast_ops.lead_time_forecast(lead_time_series(spark, data_dir))


def lead_time_forecast_horizon(spark: SparkSession, data_dir: str, horizon: int = 1) -> DataFrame:
    """Shipment lead time for each of the next `horizon` months, predictions fed back."""
    return forecast_ops.lead_time_forecast_horizon(lead_time_series(spark, data_dir), horizon)


def smoothing_forecast(spark: SparkSession, data_dir: str, horizon: int = 1) -> DataFrame:
    """Damped-trend exponential smoothing of each company's monthly turnover."""
    snap = series_ops.month_end_snap(_history(spark, data_dir, "turnover_history"))
    return forecast_ops.smoothing_forecast(snap, horizon)


def turnover_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-month turnover: smoothing plus boosted trees on its residuals, floored at zero."""
    snap = series_ops.month_end_snap(_history(spark, data_dir, "turnover_history"))
    return forecast_ops.turnover_forecast(snap)


def turnover_horizon_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_ops.clean_for_horizon(_history(spark, data_dir, "turnover_history"))


def turnover_forecast_horizon(
    spark: SparkSession, data_dir: str, horizon: int = 1, min_history: int = forecast_ops.TURNOVER_HORIZON_MIN_HISTORY
) -> DataFrame:
    """The turnover hybrid for each of the next `horizon` months."""
    return forecast_ops.turnover_forecast_horizon(turnover_horizon_series(spark, data_dir), horizon, min_history)


def forecast_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which forecast models each company's history supports, by usable monthly points.

    Companies without a single usable point are listed too, with zero points.
    """
    names = [_history(spark, data_dir, table).select("companyId") for table in ("leadtime_history", "turnover_history")]
    companies = names[0].unionByName(names[1]).filter(F.col("companyId").isNotNull()).distinct()
    lead = lead_time_series(spark, data_dir).groupBy("companyId").agg(F.count("*").alias("leadtime_points"))
    turn = series_ops.month_end_snap(_history(spark, data_dir, "turnover_history")).groupBy("companyId").agg(
        F.count("*").alias("turnover_points")
    )
    both = companies.join(lead, "companyId", "left").join(turn, "companyId", "left").fillna(
        0, subset=["leadtime_points", "turnover_points"])
    return both.select(
        "companyId", "leadtime_points", "turnover_points",
        (F.col("leadtime_points") >= forecast_ops.LEAD_TIME_MIN_HISTORY).alias("lead_time_model"),
        (F.col("turnover_points") >= forecast_ops.TURNOVER_MIN_HISTORY).alias("turnover_smoothing"),
        (F.col("turnover_points") >= forecast_ops.TURNOVER_MIN_HISTORY + 6).alias("turnover_trees"),
        (F.col("turnover_points") >= smoothing_ops.SEASONAL_MIN_POINTS).alias("turnover_seasonal"),
    )


def forecast_backtest(spark: SparkSession, data_dir: str, last: int = 3) -> DataFrame:
    """Each company's `last` known months of lead time and turnover beside what the forecasts said a month earlier."""
    turnover = series_ops.month_end_snap(_history(spark, data_dir, "turnover_history"))
    tests = {
        "shipmentLeadTimeAvg": backtest_ops.backtest(
            lead_time_series(spark, data_dir), forecast_ops.next_lead_time, forecast_ops.LEAD_TIME_MIN_HISTORY, last),
        "turnOverRate": backtest_ops.backtest(turnover, forecast_ops.next_turnover, forecast_ops.TURNOVER_MIN_HISTORY, last),
    }
    lead, turn = (df.select(F.lit(series).alias("series"), "*") for series, df in tests.items())
    return lead.unionByName(turn)


def validated_scan(
    spark: SparkSession, data_dir: str, table: str = "project", required: list[str] | None = None
) -> DataFrame:
    """A snapshot table with exactly its required columns, in order; fails if absent or incomplete."""
    return scan_ops.validated_scan(spark, table_path(data_dir, table), required or REQUIRED_COLUMNS[table])


# -------------------------------------------------------------------- reports

def _forecasts_for_report(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return lead_time_forecast(spark, data_dir), turnover_forecast(spark, data_dir)


def daily_report(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """The daily report rows: fourteen metrics per company, forecasts included, absent metrics 0."""
    run = _run(spark, data_dir, targets)
    calendar_ops.require_inputs({n: run.base.table(n) for n in SNAPSHOT_TABLES}, run.targets)
    lead, turn = _forecasts_for_report(spark, data_dir)
    return report_plans.daily_report(run, lead, turn)


def report_sink(spark: SparkSession, data_dir: str, output_dir: str | None = None, targets: Targets = None) -> DataFrame:
    """Write one JSON report file per company and date; returns (companyId, path, payload)."""
    out = output_dir or job_dir(spark, "reports")
    payloads = sinks.report_payloads(daily_report(spark, data_dir, targets)).checkpoint()
    sinks.write_report_files(payloads, out)
    return payloads


def nightly_run(spark: SparkSession, data_dir: str, output_dir: str | None = None, now: dt.datetime = DEFAULT_RUN) -> DataFrame:
    """The whole nightly cycle: report on yesterday by Korean time, write the report files, load them into the results table.

    A scheduled run passes its clock as `now` (`datetime.now(timezone.utc)`) and the same `output_dir` every night.
    Fails when an input of the target date is missing. Companies whose turnover model fails are logged and reported without it.
    """
    target = nightly_plans.target_of(now)
    out = output_dir or job_dir(spark, "nightly")
    run = _run(spark, data_dir, [target])
    calendar_ops.require_inputs({n: run.base.table(n) for n in SNAPSHOT_TABLES}, run.targets)
    turnover = series_ops.month_end_snap(_history(spark, data_dir, "turnover_history"))
    forecast = nightly_plans.turnover_with_failures_logged(turnover)
    report = report_plans.daily_report(run, lead_time_forecast(spark, data_dir), forecast, now.astimezone(KST))
    sinks.write_report_files(sinks.report_payloads(report), out)
    return nightly_plans.load_results(spark, out, target)


def kpi_backfill(spark: SparkSession, data_dir: str, output_dir: str | None = None, targets: Targets = None,
                 batch_size: int = backfill_plans.DATES_PER_COMMIT) -> DataFrame:
    """The twelve daily figures for many dates, stored partitioned by date.

    Name the same `output_dir` again after a stop to go on with the dates that are not finished.
    """
    frames = {n: read_table(spark, data_dir, n) for n in SNAPSHOT_TABLES}
    return backfill_plans.kpi_backfill(spark, frames, output_dir or job_dir(spark, "kpi_backfill"), targets, batch_size)


def monthly_kpi_report(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """The six monthly-profile KPIs side by side for a month-end."""
    return report_plans.monthly_kpi_report(_run(spark, data_dir, targets))


def profile_reconciliation(spark: SparkSession, data_dir: str, target: str | dt.date = DEFAULT_TARGET) -> DataFrame:
    """Where the daily and monthly definitions of each KPI disagree at one month-end, per company."""
    return report_plans.profile_reconciliation(_run(spark, data_dir, [target])).select(
        "kpi", "company_id", "daily_value", "monthly_value", "difference")


def stock_shortfall_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items below their safety stock per company at every snapshot date, and by how much in total."""
    return report_plans.stock_shortfall_trend(Snapshots.read(spark, data_dir))


def task_duration_histogram(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """How the lead times behind each company's long-running threshold spread over twelve-hour bands."""
    return report_plans.task_duration_histogram(_run(spark, data_dir, targets))


def overdue_projects(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """Open projects past their expected end date, with their open shipments and receipts."""
    return report_plans.overdue_projects(_run(spark, data_dir, targets))


def _tasks_until(run: KpiRun) -> DataFrame:
    return duration_ops.finished_and_open(run.at(tasks_ops.task_normalize(run.snap("T")), "T"))


def task_survival(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """How long tasks last per company and kind, with those still open counted for as long as they have been open."""
    return duration_ops.survival(_tasks_until(_run(spark, data_dir, targets))).drop("lasted")


def late_task_risk(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """Open tasks with the chance that they run past their company's long-running threshold."""
    run = _run(spark, data_dir, targets)
    return duration_ops.late_risk(_tasks_until(run), K.sla_thresholds(run))


def open_task_load(spark: SparkSession, data_dir: str, target: str | dt.date = DEFAULT_TARGET) -> DataFrame:
    """How many tasks each company had open, day by day up to `target`."""
    return duration_ops.open_load(_tasks_until(_run(spark, data_dir, [target]))).drop("target_date")


def closed_month_restatement(spark: SparkSession, data_dir: str, latest: str | dt.date = DEFAULT_TARGET) -> DataFrame:
    """How each closed month's completed tasks changed between its own snapshot and the latest one."""
    return restatement_plans.closed_month_restatement(Snapshots.read(spark, data_dir), as_dates([latest])[0])


def sla_threshold_windows(spark: SparkSession, data_dir: str, summary_dir: str | None = None, month_ends: Targets = None) -> DataFrame:
    """The long-running threshold over every range of months, from stored summaries.

    Name the same `summary_dir` every month to add only the newest month-end.
    """
    out = summary_dir or job_dir(spark, "thresholds")
    window_plans.add_months(spark, {n: read_table(spark, data_dir, n) for n in SNAPSHOT_TABLES}, out, month_ends)
    return window_plans.threshold_windows(spark, out)


def items_shipped_together(spark: SparkSession, data_dir: str, target: str | dt.date = DEFAULT_TARGET) -> DataFrame:
    """Sets of items that are often on the same outbound task, to be stored and picked together."""
    return basket_ops.shipped_together(Snapshots.read(spark, data_dir, [target]).logistics_item)


def kpi_history_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of months between which a company's lead time or turnover moved to a new level."""
    turnover = series_ops.month_end_snap(_history(spark, data_dir, "turnover_history"))
    series = {"shipmentLeadTimeAvg": lead_time_series(spark, data_dir), "turnOverRate": turnover}
    lead, turn = (level_ops.levels(df).select(F.lit(name).alias("series"), "*") for name, df in series.items())
    return lead.unionByName(turn)


def task_volume_forecast(spark: SparkSession, data_dir: str, target: str | dt.date = DEFAULT_TARGET, horizon: int = 3) -> DataFrame:
    """Tasks that will start in each of the next `horizon` months, per company and kind, with totals that add up."""
    day = as_dates([target])[0]
    return volume_plans.volume_forecast(tasks_ops.task_normalize(Snapshots.read(spark, data_dir, [day])), day, horizon)


def monthly_forecast_report(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Lead time and turnover forecasts for the next `horizon` months, side by side."""
    lead = lead_time_forecast_horizon(spark, data_dir, horizon).select(
        "companyId", "snapshotDate", "shipmentLeadTimeAvg_pred")
    turn = turnover_forecast_horizon(spark, data_dir, horizon).select(
        "companyId", "snapshotDate", "turnOverRate_pred")
    both = lead.unionByName(turn, allowMissingColumns=True).filter(F.col("companyId").isNotNull())
    return both.groupBy("companyId", "snapshotDate").agg(
        F.max("shipmentLeadTimeAvg_pred").alias("shipmentLeadTimeAvg_pred"),
        F.max("turnOverRate_pred").alias("turnOverRate_pred"),
    )


def kpi_history_rebuild(spark: SparkSession, data_dir: str, history_dir: str | None = None,
                        targets: Targets = None) -> DataFrame:
    """Upsert month-end lead time and turnover from the snapshots into the cleaned histories."""
    lead = series_ops.month_end_filter(_history(spark, data_dir, "leadtime_history")).filter(
        F.col("value").isNotNull()).select("companyId", "snapshotDate", F.col("value").alias("shipmentLeadTimeAvg"))
    turn = series_ops.month_end_filter(_history(spark, data_dir, "turnover_history")).filter(
        F.col("value").isNotNull()).select("companyId", "snapshotDate", F.col("value").alias("turnOverRate"))
    history = lead.unionByName(turn, allowMissingColumns=True)
    if targets is None:
        targets = history_plans.month_ends_with_month_start(snapshot_dates_in(read_table(spark, data_dir, "item")))
    new = history_plans.computed_history(_run(spark, data_dir, targets))
    table = f"{history_dir or job_dir(spark, 'history')}/kpi_history"
    return history_plans.rebuild(spark, history, new, table)


def snapshot_availability_check(spark: SparkSession, data_dir: str, targets: Targets = None) -> DataFrame:
    """Every snapshot input each target date needs, with its row count and status."""
    chosen = as_dates(targets) if targets is not None else snapshot_dates_in(read_table(spark, data_dir, "item"))
    snap = Snapshots.read(spark, data_dir, calendar_ops.snapshot_dates_for(chosen))
    return report_plans.snapshot_availability(spark, snap, chosen)


def snapshot_quality_audit(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rows per table, date and defect that the KPIs drop or that break key assumptions."""
    raw = {n: read_table(spark, data_dir, n).select(*REQUIRED_COLUMNS[n]) for n in SNAPSHOT_TABLES}
    out = f"{output_dir or job_dir(spark, 'quality')}/quality_audit"
    audit = report_plans.snapshot_quality_audit(raw)
    # A row without an issue per date makes the write replace the counts of dates that have none left.
    dates = reduce(DataFrame.union, [df.select("date") for df in raw.values()]).distinct()
    audit = audit.unionByName(dates, allowMissingColumns=True)
    audit.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(out)
    return spark.read.schema(QUALITY_SCHEMA).parquet(out).filter(
        F.col("issue").isNotNull()).select("table_name", "date", "issue", "row_count")


def snapshot_archive(spark: SparkSession, data_dir: str, archive_dir: str | None = None, dates: Targets = None) -> DataFrame:
    """Add snapshots to the archive and return all of it: each record once per run of dates on which it stayed unchanged.

    Name the same `archive_dir` every day to add the newest snapshots only.
    """
    out = archive_dir or job_dir(spark, "archive")
    archive_plans.add_snapshots(spark, {n: read_table(spark, data_dir, n) for n in SNAPSHOT_TABLES}, out, dates)
    return archive_plans.read_archive(spark, out)


def tenant_split(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every company's records of all tables to a folder of their own; return each row with its company."""
    frames = {n: read_table(spark, data_dir, n).select(*REQUIRED_COLUMNS[n]) for n in SNAPSHOT_TABLES}
    histories = tenant_plans.read_histories(spark, {n: table_path(data_dir, n) for n in tenant_plans.HISTORY_SCHEMAS})
    rows = tenant_plans.write_split(tenant_plans.tenant_rows(frames, histories), output_dir or job_dir(spark, "tenants"))
    snapshot_columns = [c for c in archive_plans.ARCHIVE_COLUMNS if c in rows.columns and c != "table_name"]
    return rows.select("table_name", "tenant_id", "date", *snapshot_columns, "companyId", "snapshotDate", "shipmentLeadTimeAvg", "turnOverRate")


def snapshot_stream_report(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Run the snapshot stream over a landing folder until every landed day is handled; return its table."""
    query = stream_ops.start(spark, landing_dir, output_dir, checkpoint_dir, available_now=True)
    query.awaitTermination()
    return stream_ops.read_output(spark, output_dir)


def task_status_changes(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Run the status stream over a landing folder until every landed day is handled; return all changes so far."""
    status_stream.start(spark, landing_dir, output_dir, checkpoint_dir).awaitTermination()
    return status_stream.read_changes(spark, output_dir)
