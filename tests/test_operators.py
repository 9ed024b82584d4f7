"""Shared operators on hand-built rows, and detail queries against the rates they explain."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from opskpi import jobs
from opskpi.operators import skew
from opskpi.operators.ownership import item_ownership, item_ownership_turnover
from opskpi.sources.snapshots import REQUIRED_COLUMNS, Snapshots, table_schema

D = dt.date(2026, 1, 31)


def test_hot_keys_finds_a_dominant_value(spark):
    rows = [(i, 1 if i % 3 == 0 else i) for i in range(3000)]
    df = spark.createDataFrame(rows, "line long, item long")
    assert 1 in skew.hot_keys(df, "item", min_share=0.05)


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame(
        [(i, 7 if i % 2 == 0 else (None if i % 5 == 0 else i % 11)) for i in range(500)],
        "line long, item long",
    )
    small = spark.createDataFrame([(7, "hot"), (3, "three"), (4, "four"), (None, "null")], "item long, name string")
    for how in ("inner", "left"):
        plain = big.join(small, ["item"], how)
        salted = skew.salted_join(big, small, ["item"], how, hot_on="item", spread_by="line", buckets=8, hot=[7])
        assert sorted(map(tuple, salted.select(*plain.columns).collect()), key=str) == sorted(
            map(tuple, plain.collect()), key=str
        )


def _snapshots(spark, **rows) -> Snapshots:
    frames = {
        name: spark.createDataFrame(rows.get(name, []), table_schema(name)) for name in REQUIRED_COLUMNS
    }
    return Snapshots.from_frames(frames)


def test_ownership_prefers_inbound_then_the_largest_line(spark):
    snap = _snapshots(
        spark,
        project=[(D, 10, 100, "IN_PROGRESS", "2026-01-01", None, None),
                 (D, 20, 200, "IN_PROGRESS", "2026-01-01", None, None),
                 (D, 30, None, "IN_PROGRESS", "2026-01-01", None, None)],
        inventory=[(D, 1, 10, None, None, None), (D, 2, 20, None, None, None)],
        inventory_item=[(D, 101, 5, 1), (D, 102, 5, 2), (D, 103, 5, 2)],   # item 5: both inbound, line 103 wins
        logistics=[(D, 8, 10, None, None, None), (D, 9, 30, None, None, None)],
        logistics_item=[(D, 201, 6, 8, 1.0), (D, 202, 6, 9, 1.0),          # item 6: outbound only
                        (D, 203, 5, 8, 1.0)],
        item=[],
    )
    got = {r.item_id: (r.company_id, r.project_id, r.source) for r in item_ownership(snap).collect()}
    assert got == {5: (200, 20, "inbound"), 6: (100, 10, "outbound")}
    # Turnover's variant: the last outbound line (202) reaches no company, so item 6 is unowned.
    turnover = {r.item_id: r.company_id for r in item_ownership_turnover(snap).collect()}
    assert turnover == {5: 200, 6: None}
    for owners in (item_ownership(snap), item_ownership_turnover(snap)):
        plan = owners._jdf.queryExecution().optimizedPlan().toString()
        assert not re.search(r"Aggregate \[[^]]*logistics_item_id", plan), "outbound lines need no shuffle to drop repeats"


def test_cohorts_add_up_to_the_completion_rates(spark, sf_small):
    for cohort, rate, total, done in (
        (jobs.shipping_completion_cohort, jobs.shipping_completion_rate,
         "total_requested_shipping", "completed_shipping"),
        (jobs.project_completion_cohort, jobs.project_completion_rate,
         "total_requested_projects", "completed_projects"),
    ):
        from_cohort = cohort(spark, sf_small).groupBy("target_date", "company_id").agg(
            F.count("*").alias(total), F.count_if("is_done").alias(done)
        )
        cols = ["target_date", "company_id", total, done]
        assert sorted(from_cohort.select(*cols).collect()) == sorted(rate(spark, sf_small).select(*cols).collect())


def test_breach_flags_add_up_to_the_task_rate(spark, sf_small):
    flags = jobs.sla_breach_flags(spark, sf_small)
    counts = {
        (r.target_date, r.company_id): (r.n, r.over)
        for r in flags.groupBy("target_date", "company_id").agg(
            F.count("*").alias("n"), F.count_if(F.coalesce("is_over", F.lit(False))).alias("over")
        ).collect()
    }
    rate = jobs.long_term_task_rate(spark, sf_small).collect()
    assert rate
    for r in rate:
        n, over = counts.get((r.target_date, r.company_id), (0, 0))
        assert (r.total_task_count, r.total_delayed_count) == (n, over)


def test_item_flags_add_up_to_both_safety_stock_rates(spark, sf_small):
    flags = jobs.safety_stock_item_flags(spark, sf_small)
    agg = {
        r.company_id: (r.n, r.daily, r.monthly)
        for r in flags.groupBy("company_id").agg(
            F.count("*").alias("n"), F.count_if("secured_daily").alias("daily"),
            F.count_if("secured_monthly").alias("monthly"),
        ).collect()
    }
    for r in jobs.safety_stock_rate(spark, sf_small).collect():
        assert (r.total_items, r.secured_items) == agg[r.company_id][:2]
    for r in jobs.safety_stock_rate_monthly(spark, sf_small).collect():
        n, _, monthly = agg[r.company_id]
        assert abs(r.safety_stock_rate_monthly - round(100.0 * monthly / n, 3)) < 1e-9


def test_many_targets_in_one_plan_equal_one_target_at_a_time(spark, sf_small):
    targets = ["2025-12-31", "2026-01-15", "2026-01-31"]
    together = jobs.long_term_task_rate(spark, sf_small, targets=targets)
    for t in targets:
        alone = jobs.long_term_task_rate(spark, sf_small, targets=[t])
        part = together.filter(F.col("target_date") == F.lit(dt.date.fromisoformat(t)))
        assert sorted(part.collect()) == sorted(alone.collect())


def test_company_stock_gathers_no_table_in_the_driver(spark, sf_tiny):
    plan = jobs.company_stock(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
