"""Reports that combine the KPIs: the daily report, the multi-date figure
table, the month-end reports and the checks that run before and after them.

Combining is a `unionByName` of the per-KPI results followed by one
`groupBy(target_date, company_id)`, never a chain of outer joins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opskpi.functions import exprs as X
from opskpi.operators.calendar import HISTORY_ROLES, ROLES, role_dates
from opskpi.operators.ownership import item_ownership
from opskpi.plans import kpis as K
from opskpi.plans.context import KST, KpiRun
from opskpi.sources.snapshots import SNAPSHOT_TABLES, Snapshots, distinct_projects

# The twelve non-forecast figures of the daily report: (figure, KPI function, KPI column).
DAILY_FIGURES = [
    ("safety_stock_rate", "safety_stock_rate", "safety_stock_rate"),
    ("shipment_lead_time_avg", "shipment_lead_time", "shipment_lead_time_avg_hours"),
    ("shipping_completion_rate", "shipping_completion_rate", "shipping_completion_rate"),
    ("project_completion_rate", "project_completion_rate", "project_completion_rate"),
    ("long_term_task_rate", "long_term_task_rate", "long_term_task_rate"),
    ("total_task_count", "long_term_task_rate", "total_task_count"),
    ("logistics_task_count", "long_term_task_rate", "logistics_task_count"),
    ("inventory_task_count", "long_term_task_rate", "inventory_task_count"),
    ("total_delayed_count", "long_term_task_rate", "total_delayed_count"),
    ("logistics_delayed_count", "long_term_task_rate", "logistics_delayed_count"),
    ("inventory_delayed_count", "long_term_task_rate", "inventory_delayed_count"),
    ("inventory_turnover", "inventory_turnover", "inventory_turnover"),
]
COUNT_FIGURES = {f for f, _, c in DAILY_FIGURES if c.endswith("_count")}
FIGURE_COLUMNS = ["target_date", "company_id"] + [f for f, _, _ in DAILY_FIGURES]

# Report metric names, in output order, and the figure each comes from.
REPORT_METRICS = [
    ("safetyStockRate", "safety_stock_rate"),
    ("shipmentLeadTimeAvg", "shipment_lead_time_avg"),
    ("shippingCompletionRate", "shipping_completion_rate"),
    ("projectCompletionRate", "project_completion_rate"),
    ("longTermTaskRate", "long_term_task_rate"),
    ("totalTaskCount", "total_task_count"),
    ("logisticsTaskCount", "logistics_task_count"),
    ("inventoryTaskCount", "inventory_task_count"),
    ("totalDelayedCount", "total_delayed_count"),
    ("logisticsDelayedCount", "logistics_delayed_count"),
    ("inventoryDelayedCount", "inventory_delayed_count"),
    ("turnOverRate", "inventory_turnover"),
    ("predShipmentLeadTime", "pred_shipment_lead_time"),
    ("predTurnOverRate", "pred_inventory_turnover"),
]


def _zero(figure: str):
    return F.lit(0).cast("bigint") if figure in COUNT_FIGURES else F.lit(0.0)


def _combine(parts: list[DataFrame], keys: list[str], values: list[str], fill_zero: bool) -> DataFrame:
    """Outer-merge per-KPI rows on `keys`: union, then one aggregate per key."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    aggs = [F.max(v).alias(v) for v in values]
    merged = out.groupBy(*keys).agg(*aggs)
    if fill_zero:
        merged = merged.select(*keys, *[F.coalesce(F.col(v), _zero(v)).alias(v) for v in values])
    return merged


def kpi_figures(run: KpiRun) -> DataFrame:
    """The twelve non-forecast report figures per target date and company, 0 where absent."""
    results = {name: getattr(K, name)(run) for name in {k for _, k, _ in DAILY_FIGURES}}
    parts = []
    for name, df in results.items():
        cols = [F.col(c).alias(f) for f, k, c in DAILY_FIGURES if k == name]
        parts.append(df.select("target_date", "company_id", *cols))
    figures = [f for f, _, _ in DAILY_FIGURES]
    return _combine(parts, ["target_date", "company_id"], figures, fill_zero=True).select(*FIGURE_COLUMNS)


def daily_report(run: KpiRun, lead_forecast: DataFrame, turnover_forecast: DataFrame,
                 calculated_at: dt.datetime | None = None) -> DataFrame:
    """One report row per target date and company found in any KPI or forecast.

    `lead_forecast` has (company_id, pred_shipment_lead_time) and
    `turnover_forecast` (company_id, pred_inventory_turnover); forecasts are
    per company and repeat for every target date.
    """
    figures = kpi_figures(run)
    every_target = F.explode(F.array(*[F.lit(t) for t in run.targets])).alias("target_date")
    forecasts = [
        lead_forecast.select(every_target, "company_id", "pred_shipment_lead_time"),
        turnover_forecast.select(every_target, "company_id", "pred_inventory_turnover"),
    ]
    values = [f for _, f in REPORT_METRICS]
    merged = _combine([figures] + forecasts, ["target_date", "company_id"], values, fill_zero=True)
    stamp = (calculated_at or dt.datetime.now(KST)).isoformat(timespec="seconds")
    return merged.select(
        F.col("company_id").alias("companyId"),
        F.date_format("target_date", "yyyy-MM-dd").alias("snapshotDate"),
        F.struct(*[F.col(f).alias(m) for m, f in REPORT_METRICS]).alias("metrics"),
        F.lit(stamp).alias("calculatedAt"),
    )


# ------------------------------------------------------------ monthly profile

MONTHLY_VALUES = [
    ("safety_stock_rate_monthly", "safety_stock_rate", "safety_stock_rate"),
    ("shipment_lead_time", "shipment_lead_time", "shipment_lead_time_avg_hours"),
    ("shipping_completion_rate", "shipping_completion_rate", "shipping_completion_rate"),
    ("project_completion_rate", "project_completion_rate", "project_completion_rate"),
    ("long_term_task_rate", "long_term_task_rate", "long_term_task_rate"),
    ("turnover_monthly", "inventory_turnover", "inventory_turnover"),
]


def monthly_kpi_report(run: KpiRun) -> DataFrame:
    """The six monthly-profile KPIs side by side; null where a KPI has no row for the company."""
    parts = [
        getattr(K, fn)(run, K.MONTHLY).select("target_date", "company_id", F.col(col).alias(name))
        for name, fn, col in MONTHLY_VALUES
    ]
    names = [n for n, _, _ in MONTHLY_VALUES]
    merged = _combine(parts, ["target_date", "company_id"], names, fill_zero=False)
    return merged.select(X.month_label("target_date").alias("month"), "company_id", *names)


# (kpi, KPI function, daily column, monthly column)
RECONCILED = [
    ("safety_stock", "safety_stock_rate", "safety_stock_rate", "safety_stock_rate"),
    ("shipment_lead_time", "shipment_lead_time", "shipment_lead_time_avg_hours", "shipment_lead_time_avg_hours"),
    ("shipping_completion", "shipping_completion_rate", "shipping_completion_rate", "shipping_completion_rate"),
    ("project_completion", "project_completion_rate", "project_completion_rate", "project_completion_rate"),
    ("long_term_task", "long_term_task_rate", "long_term_task_rate", "long_term_task_rate"),
    ("inventory_turnover", "inventory_turnover", "inventory_turnover", "inventory_turnover"),
]


def profile_reconciliation(run: KpiRun) -> DataFrame:
    """Daily against monthly value of each KPI per company, with their difference."""
    parts = []
    for kpi, fn, col, _ in RECONCILED:
        daily = getattr(K, fn)(run, K.DAILY).select(
            "target_date", F.lit(kpi).alias("kpi"), "company_id", F.col(col).alias("daily_value"))
        monthly = getattr(K, fn)(run, K.MONTHLY).select(
            "target_date", F.lit(kpi).alias("kpi"), "company_id", F.col(col).alias("monthly_value"))
        parts += [daily, monthly]
    merged = _combine(parts, ["target_date", "kpi", "company_id"], ["daily_value", "monthly_value"], fill_zero=False)
    return merged.withColumn("difference", F.col("daily_value") - F.col("monthly_value"))


# ------------------------------------------------------------------- trends

def stock_shortfall_trend(snap: Snapshots) -> DataFrame:
    """Per snapshot date and company: owned items, those below their safety stock, and by how much in total.

    A missing quantity or safety stock counts as 0. Surplus on one item never offsets another's shortfall.
    """
    owners = item_ownership(snap).filter(F.col("company_id").isNotNull()).select("date", "item_id", "company_id")
    zero = F.lit(0.0)
    gap = F.greatest(F.coalesce("safety_stock", zero) - F.coalesce("item_quantity", zero), zero)
    items = snap.item.dropDuplicates(["date", "item_id"]).select("date", "item_id", gap.alias("shortfall"))
    return items.join(owners, ["date", "item_id"], "inner").groupBy("date", "company_id").agg(
        F.count("*").alias("total_items"), F.count_if(F.col("shortfall") > 0).alias("short_items"),
        F.sum("shortfall").alias("total_shortfall"))


BAND_HOURS, BANDS = 12, 20


def task_duration_histogram(run: KpiRun) -> DataFrame:
    """Counts of the lead times behind each long-running threshold, in bands of BAND_HOURS and one open band."""
    keys = ["target_date", "company_id", "task_type"]
    band = F.least(F.floor(F.col("lead_time") / BAND_HOURS), F.lit(BANDS)).cast("int").alias("band")
    counts = K.historical_lead_times(run).filter(F.col("lead_time") > 0).groupBy(*keys, band).agg(
        F.count("*").alias("task_count"))
    every_band = K.sla_thresholds(run).select(*keys, "p80", F.explode(F.sequence(F.lit(0), F.lit(BANDS))).alias("band"))
    start = F.col("band") * BAND_HOURS
    return every_band.join(counts, [*keys, "band"], "left").select(
        *keys, start.alias("band_start"), F.when(F.col("band") < BANDS, start + BAND_HOURS).alias("band_end"),
        F.coalesce("task_count", F.lit(0).cast("bigint")).alias("task_count"), "p80")


def overdue_projects(run: KpiRun) -> DataFrame:
    """Projects with a company that are open past their expected end at T, with the tasks that remain."""
    snap = run.snap("T")

    def is_open(status: str) -> Column:
        return ~F.coalesce(F.upper(status) == X.COMPLETED, F.lit(False))

    def open_tasks(tasks: DataFrame, task_id: str, status: str, name: str) -> DataFrame:
        return tasks.filter(is_open(status) & F.col(task_id).isNotNull() & F.col("project_id").isNotNull()).groupBy(
            "date", "project_id").agg(F.count_distinct(task_id).alias(name))

    projects = run.at(distinct_projects(snap.project), "T").withColumn(
        "expected_end", X.parse_iso_date("project_expected_end_date")).filter(
        F.col("company_id").isNotNull() & is_open("project_status") & (F.col("expected_end") < F.col("target_date")))
    with_tasks = projects.join(
        open_tasks(snap.logistics, "logistics_id", "logistics_status", "open_shipments"), ["date", "project_id"], "left").join(
        open_tasks(snap.inventory, "inventory_id", "inventory_status", "open_receipts"), ["date", "project_id"], "left")
    return with_tasks.fillna(0, subset=["open_shipments", "open_receipts"]).select(
        "target_date", "project_id", "company_id", "project_status", "expected_end",
        F.date_diff("target_date", "expected_end").alias("days_overdue"), "open_shipments", "open_receipts")


# -------------------------------------------------------------- input checks

def required_inputs(targets: Iterable[dt.date]) -> list[tuple[dt.date, str, str, dt.date]]:
    """(target_date, table_name, role, snapshot_date) for every input a daily run reads."""
    rows = []
    for t in targets:
        dates = role_dates(t)
        for role in ROLES:
            tables = SNAPSHOT_TABLES if role in ("T", "M0") else ("project", "logistics", "inventory")
            rows += [(t, name, role, dates[role]) for name in tables]
    return rows


def snapshot_availability(spark, snap: Snapshots, targets: Iterable[dt.date]) -> DataFrame:
    """Row count and status (ok / warning / error) of every input each target date needs."""
    from pyspark.sql import types as T

    needed = spark.createDataFrame(required_inputs(targets), T.StructType([
        T.StructField("target_date", T.DateType()), T.StructField("table_name", T.StringType()),
        T.StructField("role", T.StringType()), T.StructField("snapshot_date", T.DateType()),
    ]))
    counts = None
    for name in SNAPSHOT_TABLES:
        c = snap.table(name).groupBy("date").count().select(
            F.lit(name).alias("table_name"), F.col("date").alias("snapshot_date"), F.col("count").alias("row_count"))
        counts = c if counts is None else counts.unionByName(c)
    out = needed.join(counts, ["table_name", "snapshot_date"], "left").withColumn(
        "row_count", F.coalesce("row_count", F.lit(0).cast("bigint")))
    status = (
        F.when(F.col("row_count") > 0, F.lit("ok"))
        .when(F.col("role").isin(list(HISTORY_ROLES)), F.lit("warning"))
        .otherwise(F.lit("error"))
    )
    return out.select("target_date", "table_name", "role", "snapshot_date", "row_count", status.alias("status"))


# ------------------------------------------------------------- data quality

FIRST_ID = {
    "project": "project_id", "inventory": "inventory_id", "logistics": "logistics_id",
    "inventory_item": "inventory_item_id", "logistics_item": "logistics_item_id", "item": "item_id",
}
TIME_COLUMNS = {
    "logistics": ("logistic_created_at", "logistics_completed_at"),
    "inventory": ("inventory_created_at", "inventory_completed_at"),
}
LINE_TASKS = {"inventory_item": ("inventory", "inventory_id"), "logistics_item": ("logistics", "logistics_id")}


def _issue(df: DataFrame, table: str, issue: str, count_col: str | None = None) -> DataFrame:
    agg = F.sum(count_col) if count_col else F.count("*")
    return df.groupBy("date").agg(agg.cast("bigint").alias("row_count")).select(
        F.lit(table).alias("table_name"), "date", F.lit(issue).alias("issue"), "row_count")


def _bad_time(c: str):
    return F.col(c).isNotNull() & X.parse_iso_timestamp(c).isNull()


def snapshot_quality_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """Per table, snapshot date and kind of defect, the number of affected rows (only counts above 0)."""
    parts = []
    for table, df in raw.items():
        copies = df.groupBy(*df.columns).count().filter(F.col("count") > 1).withColumn("extra", F.col("count") - 1)
        parts.append(_issue(copies, table, "repeated_row", "extra"))
        parts.append(_issue(df.filter(F.col(FIRST_ID[table]).isNull()), table, "null_id"))
    parts.append(_issue(raw["project"].filter(F.col("company_id").isNull()), "project", "null_company"))
    for table, (created, completed) in TIME_COLUMNS.items():
        df = raw[table]
        parts.append(_issue(df.filter(_bad_time(created) | _bad_time(completed)), table, "bad_time"))
        projects = raw["project"].select("date", "project_id").distinct()
        orphans = df.filter(F.col("project_id").isNotNull()).join(projects, ["date", "project_id"], "left_anti")
        parts.append(_issue(orphans, table, "orphan_project"))
    for table, (task_table, key) in LINE_TASKS.items():
        tasks = raw[task_table].filter(F.col(key).isNotNull()).select("date", key).distinct()
        orphans = raw[table].filter(F.col(key).isNotNull()).join(tasks, ["date", key], "left_anti")
        parts.append(_issue(orphans, table, "orphan_task"))
    li = raw["logistics_item"]
    versions = li.distinct().groupBy("date", "logistics_item_id").count().filter(F.col("count") > 1).withColumn(
        "extra", F.col("count") - 1)
    parts.append(_issue(versions, "logistics_item", "conflicting_line", "extra"))
    q = F.col("item_quantity")
    parts.append(_issue(raw["item"].filter(q.isNull() | F.isnan(q) | (q < 0)), "item", "bad_quantity"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("row_count") > 0)
