"""The six operations KPIs, one implementation each, in two profiles.

The *daily* profile is what the daily report publishes; the *monthly* profile
is the month-end variant with its own rules (Korean status words, a stricter
safety-stock test, shipment credit to the shipping project's company, ...).
`Profile` holds those differences so each KPI has a single plan.

Every function takes a `KpiRun` and returns rows keyed by `target_date` and
`company_id`, so one call computes any number of target dates at once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opskpi.functions import exprs as X
from opskpi.operators.ownership import item_ownership, item_ownership_turnover
from opskpi.operators.sla import breach_flags, thresholds
from opskpi.operators.stock import company_stock, line_quantities, line_shipped_quantity
from opskpi.operators.tasks import snapshot_lead_times
from opskpi.plans.context import KpiRun
from opskpi.sources.snapshots import distinct_projects, project_companies


@dataclass(frozen=True)
class Profile:
    name: str
    korean_status: bool          # accept 완료 / 진행 중 next to the English codes
    secured_needs_values: bool   # a missing quantity or safety stock never secures
    lead_time_keeps_negative: bool
    lead_time_digits: int | None
    carry_over_in_progress_only: bool
    tasks_need_id: bool
    list_idle_companies: bool
    credit_shipper: bool         # shipments count for the shipping project's company
    zero_stock_gives_null: bool


DAILY = Profile("daily", False, False, False, 2, False, False, True, False, False)
MONTHLY = Profile("monthly", True, True, True, None, True, True, False, True, True)


# ---------------------------------------------------------------- safety stock

def safety_stock_items(run: KpiRun) -> DataFrame:
    """Owned items present at T with both secured flags (one row per item)."""
    snap = run.snap("T")
    owners = run.at(item_ownership(snap).select("date", "item_id", "company_id"), "T")
    items = run.at(snap.item.dropDuplicates(["date", "item_id"]), "T")
    qty, safety = F.col("item_quantity"), F.col("safety_stock")
    return items.join(owners, ["target_date", "date", "item_id"], "inner").select(
        "target_date", "item_id", "company_id", "item_quantity", "safety_stock",
        (F.coalesce(qty, F.lit(0.0)) >= F.coalesce(safety, F.lit(0.0))).alias("secured_daily"),
        F.coalesce(qty >= safety, F.lit(False)).alias("secured_monthly"),
    )


def safety_stock_rate(run: KpiRun, profile: Profile = DAILY) -> DataFrame:
    flag = "secured_monthly" if profile.secured_needs_values else "secured_daily"
    agg = safety_stock_items(run).groupBy("target_date", "company_id").agg(
        F.count("*").alias("total_items"), F.count_if(F.col(flag)).alias("secured_items")
    )
    return agg.select(
        "target_date", "company_id", "total_items", "secured_items",
        X.round_half_even(X.percent("secured_items", "total_items"), 3).alias("safety_stock_rate"),
    )


def stock_cover_days(run: KpiRun) -> DataFrame:
    """Days until each owned item falls to its safety stock at the pace shipped since the month start.

    A line ships what its largest quantity at T exceeds that at the month start; missing values count as 0.
    """
    quantity = F.coalesce("logistics_processed_quantity", F.lit(0.0))

    def largest(role: str) -> Column:
        return F.max(F.when(F.col("role") == role, quantity))

    lines = run.at(run.snap("T", "M0").logistics_item, "T", "M0", keep_role=True).groupBy(
        "target_date", "item_id", "logistics_item_id").agg(largest("T").alias("now"), largest("M0").alias("before"))
    shipped = lines.filter(F.col("now").isNotNull()).groupBy("target_date", "item_id").agg(
        F.sum(F.greatest(F.col("now") - F.coalesce("before", F.lit(0.0)), F.lit(0.0))).alias("shipped_quantity"))
    zero = F.lit(0.0)
    items = safety_stock_items(run).select(
        "target_date", "item_id", "company_id", F.coalesce("item_quantity", zero).alias("item_quantity"),
        F.coalesce("safety_stock", zero).alias("safety_stock"))
    days = F.date_diff("target_date", X.month_start("target_date"))
    spare = F.greatest(F.col("item_quantity") - F.col("safety_stock"), zero)
    return items.join(shipped, ["target_date", "item_id"], "left").withColumn(
        "shipped_quantity", F.coalesce("shipped_quantity", zero)).withColumn(
        "daily_use", F.try_divide(F.col("shipped_quantity"), days)).withColumn("days_left", F.try_divide(spare, F.col("daily_use")))


# ------------------------------------------------------------ task lead times

def lead_times(run: KpiRun, profile: Profile, roles: tuple[str, ...], task_types=("logistics", "inventory")) -> DataFrame:
    snap = run.snap(*roles)
    lt = snapshot_lead_times(snap.logistics, snap.inventory, snap.project, profile.korean_status, task_types)
    return run.at(lt, *roles)


def task_lead_times(run: KpiRun, profile: Profile = DAILY) -> DataFrame:
    return lead_times(run, profile, ("T",)).select("target_date", "task_type", "company_id", "task_id", "lead_time")


def historical_lead_times(run: KpiRun, profile: Profile = DAILY) -> DataFrame:
    return lead_times(run, profile, ("P1", "P2", "P3")).select(
        "target_date", F.col("date").alias("snapshot_date"), "task_type", "company_id", "task_id", "lead_time"
    )


def sla_thresholds(run: KpiRun, profile: Profile = DAILY) -> DataFrame:
    """Thresholds of every target; they depend on its month only, so each month is computed once."""
    first = {}
    for target in run.targets:
        first.setdefault(target.replace(day=1), target)
    of_month = thresholds(historical_lead_times(run.only(first.values()), profile)).withColumnRenamed("target_date", "_first")
    targets = run.spark.createDataFrame(
        [(first[t.replace(day=1)], t) for t in run.targets], "_first date, target_date date")
    return of_month.join(F.broadcast(targets), "_first").select(
        "target_date", "company_id", "task_type", "sample_size", "p80")


def sla_breach_flags(run: KpiRun, profile: Profile = DAILY) -> DataFrame:
    return breach_flags(task_lead_times(run, profile), sla_thresholds(run, profile))


def shipment_lead_time(run: KpiRun, profile: Profile = DAILY) -> DataFrame:
    lt = lead_times(run, profile, ("T",), ("logistics",))
    if not profile.lead_time_keeps_negative:
        lt = lt.filter(F.col("lead_time") >= 0)
    avg = F.avg("lead_time")
    if profile.lead_time_digits is not None:
        avg = X.round_half_even(avg, profile.lead_time_digits)
    return lt.groupBy("target_date", "company_id").agg(
        avg.alias("shipment_lead_time_avg_hours"), F.count("task_id").alias("completed_count")
    )


def active_companies(project) -> DataFrame:
    """(date, company_id, project_count): companies with projects on each snapshot date."""
    return (
        project.filter(F.col("company_id").isNotNull())
        .groupBy("date", "company_id")
        .agg(F.count_distinct("project_id").alias("project_count"))
    )


def long_term_task_rate(run: KpiRun, profile: Profile = DAILY) -> DataFrame:
    flags = sla_breach_flags(run, profile)
    if profile.tasks_need_id:
        flags = flags.filter(F.col("task_id").isNotNull())
    over = F.coalesce(F.col("is_over"), F.lit(False))
    is_log = F.col("task_type") == "logistics"
    is_inv = F.col("task_type") == "inventory"
    counts = flags.groupBy("target_date", "company_id").agg(
        F.count("*").alias("total_task_count"),
        F.count_if(over).alias("total_delayed_count"),
        F.count_if(is_log).alias("logistics_task_count"),
        F.count_if(is_inv).alias("inventory_task_count"),
        F.count_if(is_log & over).alias("logistics_delayed_count"),
        F.count_if(is_inv & over).alias("inventory_delayed_count"),
    )
    count_cols = [
        "total_task_count", "total_delayed_count", "logistics_task_count",
        "inventory_task_count", "logistics_delayed_count", "inventory_delayed_count",
    ]
    if profile.list_idle_companies:
        companies = run.at(
            run.snap("T").project.filter(F.col("company_id").isNotNull()).select("date", "company_id").distinct(),
            "T",
        ).select("target_date", "company_id")
        counts = companies.join(counts, ["target_date", "company_id"], "left").fillna(0, subset=count_cols)
    rate = F.coalesce(X.percent("total_delayed_count", "total_task_count"), F.lit(0.0))
    return counts.select(
        "target_date", "company_id", X.round_half_even(rate, 3).alias("long_term_task_rate"), *count_cols
    )


# ----------------------------------------------------------- completion rates

def shipping_completion_cohort(run: KpiRun, profile: Profile = DAILY) -> DataFrame:
    """Eligible (company, shipment) pairs of each target month with their flags."""
    snap = run.snap("T", "P1")
    log = snap.logistics.select(
        "date", "logistics_id", "project_id",
        X.is_completed("logistics_status", profile.korean_status).alias("completed"),
        X.parse_iso_timestamp("logistic_created_at").alias("created_at"),
        X.parse_iso_timestamp("logistics_completed_at").alias("completed_at"),
    ).filter(F.col("logistics_id").isNotNull())
    carried = run.at(log.filter(~F.col("completed")), "P1").select(
        "target_date", "logistics_id", "project_id",
        F.lit(True).alias("carried_over"), F.lit(False).alias("created_in_month"), F.lit(False).alias("is_done"),
    )
    current = run.at(log, "T").select(
        "target_date", "logistics_id", "project_id",
        F.lit(False).alias("carried_over"),
        X.in_month_of("created_at", "target_date").alias("created_in_month"),
        (F.col("completed") & X.in_month_of("completed_at", "target_date")).alias("is_done"),
    ).filter(F.col("created_in_month") | F.col("is_done"))
    # Every shipment takes its company from the project table at T.
    companies_t = run.at(
        project_companies(snap.project).filter(F.col("company_id").isNotNull()), "T"
    ).select("target_date", "project_id", "company_id")
    pairs = carried.unionByName(current).join(companies_t, ["target_date", "project_id"], "inner")
    return _cohort(pairs, "logistics_id")


def _cohort(pairs: DataFrame, id_col: str) -> DataFrame:
    flags = pairs.groupBy("target_date", "company_id", id_col).agg(
        F.max("carried_over").alias("carried_over"),
        F.max("created_in_month").alias("created_in_month"),
        F.max("is_done").alias("is_done"),
    )
    return flags.filter(F.col("carried_over") | F.col("created_in_month")).select(
        "target_date", "company_id", id_col, "carried_over", "created_in_month", "is_done"
    )


def _rate(cohort: DataFrame, total: str, done: str, rate: str) -> DataFrame:
    agg = cohort.groupBy("target_date", "company_id").agg(
        F.count("*").alias(total), F.count_if(F.col("is_done")).alias(done)
    )
    return agg.select("target_date", "company_id", total, done, X.round_half_even(X.percent(done, total), 3).alias(rate))


def shipping_completion_rate(run: KpiRun, profile: Profile = DAILY) -> DataFrame:
    return _rate(shipping_completion_cohort(run, profile),
                 "total_requested_shipping", "completed_shipping", "shipping_completion_rate")


def project_completion_cohort(run: KpiRun, profile: Profile = DAILY) -> DataFrame:
    snap = run.snap("T", "P1")
    prj = distinct_projects(snap.project).filter(
        F.col("project_id").isNotNull() & F.col("company_id").isNotNull()
    ).select(
        "date", "project_id", "company_id",
        X.is_completed("project_status", profile.korean_status).alias("completed"),
        X.is_in_progress("project_status", accept_korean=True).alias("in_progress"),
        X.parse_iso_date("project_create_date").alias("created_on"),
        X.parse_iso_date("project_end_date").alias("ended_on"),
    )
    open_test = F.col("in_progress") if profile.carry_over_in_progress_only else ~F.col("completed")
    carried = run.at(prj.filter(open_test), "P1").select(
        "target_date", "project_id", "company_id",
        F.lit(True).alias("carried_over"), F.lit(False).alias("created_in_month"), F.lit(False).alias("is_done"),
    )
    current = run.at(prj, "T").select(
        "target_date", "project_id", "company_id",
        F.lit(False).alias("carried_over"),
        X.in_month_of("created_on", "target_date").alias("created_in_month"),
        (F.col("completed") & X.in_month_of("ended_on", "target_date")).alias("is_done"),
    ).filter(F.col("created_in_month") | F.col("is_done"))
    return _cohort(carried.unionByName(current), "project_id")


def project_completion_rate(run: KpiRun, profile: Profile = DAILY) -> DataFrame:
    return _rate(project_completion_cohort(run, profile),
                 "total_requested_projects", "completed_projects", "project_completion_rate")


# --------------------------------------------------------- inventory turnover

def turnover_lines(run: KpiRun, profile: Profile = DAILY) -> DataFrame:
    """Per-line month-to-date shipments at each target (line_shipped_quantity)."""
    snap = run.snap("T", "M0")
    if profile.credit_shipper:
        lines = shipper_line_quantities(snap)
    else:
        lines = line_quantities(snap.logistics_item, item_ownership_turnover(snap))
    return line_shipped_quantity(run.at(lines, "T", "M0", keep_role=True))


def shipper_line_quantities(snap) -> DataFrame:
    """(date, company_id, logistics_item_id, quantity) crediting each line to its own task's project."""
    per_line = snap.logistics_item.filter(F.col("logistics_id").isNotNull()).groupBy(
        "date", "logistics_item_id", "logistics_id"
    ).agg(F.max("logistics_processed_quantity").alias("quantity"))
    tasks = snap.logistics.filter(F.col("logistics_id").isNotNull()).select("date", "logistics_id", "project_id").distinct()
    companies = project_companies(snap.project).filter(F.col("company_id").isNotNull())
    return (
        per_line.join(tasks, ["date", "logistics_id"], "inner")
        .join(companies, ["date", "project_id"], "inner")
        .groupBy("date", "company_id", "logistics_item_id")
        .agg(F.coalesce(F.max("quantity"), F.lit(0.0)).alias("quantity"))
    )


def turnover_stock(run: KpiRun, profile: Profile = DAILY) -> DataFrame:
    """(date, company_id, stock, item_count) at the T and M0 snapshots."""
    snap = run.snap("T", "M0")
    if profile.credit_shipper:
        return company_stock(snap.item.dropDuplicates(["date", "item_id"]), item_ownership(snap))
    return company_stock(snap.item, item_ownership_turnover(snap))


def inventory_turnover(run: KpiRun, profile: Profile = DAILY) -> DataFrame:
    stock = turnover_stock(run, profile)
    zero = F.lit(0.0)
    parts = run.at(stock, "T", "M0").select("target_date", "company_id", "stock", zero.alias("shipped")).unionByName(
        turnover_lines(run, profile).select("target_date", "company_id", zero.alias("stock"), "shipped"))
    agg = parts.groupBy("target_date", "company_id").agg(
        F.sum("shipped").alias("shipped_quantity"), (F.sum("stock") / 2.0).alias("average_stock")
    )
    ratio = X.round_half_even(F.try_divide(F.col("shipped_quantity"), F.col("average_stock")), 3)
    if not profile.zero_stock_gives_null:
        ratio = F.when(F.col("average_stock") == 0, F.lit(0.0)).otherwise(ratio)
    return agg.select("target_date", "company_id", "shipped_quantity", "average_stock", ratio.alias("inventory_turnover"))
