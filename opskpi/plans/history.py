"""Feed the forecasts with the job's own month-end results.

Month-end lead time and turnover computed from the snapshots are merged into
the cleaned KPI histories by (company, month-end date): a computed value
replaces the history's value for the same key, other history rows stay.

The merged table is partitioned by month-end and remembers which values were
computed, so a later run keeps them, takes up new or corrected history rows, and
rewrites only the months that changed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opskpi.plans import kpis as K
from opskpi.plans.backfill import read_or_empty
from opskpi.plans.context import KpiRun

KEYS = ["companyId", "snapshotDate"]
VALUES = ["shipmentLeadTimeAvg", "turnOverRate"]
COMPUTED = {v: f"{v}_computed" for v in VALUES}
TABLE_SCHEMA = "companyId long, " + ", ".join(f"{c} double" for c in [*VALUES, *COMPUTED.values()]) + ", snapshotDate date"


def month_ends_with_month_start(dates: Iterable[dt.date]) -> list[dt.date]:
    present = set(dates)
    return sorted(
        d for d in present
        if (d + dt.timedelta(days=1)).day == 1 and d.replace(day=1) in present
    )


def computed_history(run: KpiRun) -> DataFrame:
    """(companyId, snapshotDate, shipmentLeadTimeAvg, turnOverRate) computed at each target month-end."""
    lead = K.shipment_lead_time(run).select(
        F.col("company_id").alias("companyId"), F.col("target_date").alias("snapshotDate"),
        F.col("shipment_lead_time_avg_hours").alias("shipmentLeadTimeAvg"))
    turn = K.inventory_turnover(run).select(
        F.col("company_id").alias("companyId"), F.col("target_date").alias("snapshotDate"),
        F.col("inventory_turnover").alias("turnOverRate"))
    return lead.unionByName(turn, allowMissingColumns=True)


def merge(new: DataFrame, history: DataFrame, table: DataFrame) -> DataFrame:
    """One row per key of any input; per value the first of: new, computed earlier, history, table."""
    computed_earlier = table.select(*KEYS, *[F.col(c).alias(v) for v, c in COMPUTED.items()])
    layers = [new, computed_earlier, history, table.select(*KEYS, *VALUES)]
    tagged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                    [layer.withColumn("_layer", F.lit(i)) for i, layer in enumerate(layers)])

    def first_of(value: str, n_layers: int) -> Column:
        return F.coalesce(*[F.max(F.when(F.col("_layer") == i, F.col(value))) for i in range(n_layers)])

    return tagged.groupBy(*KEYS).agg(
        *[first_of(v, len(layers)).alias(v) for v in VALUES], *[first_of(v, 2).alias(c) for v, c in COMPUTED.items()])


def _month_digests(table: DataFrame, name: str) -> DataFrame:
    content = F.struct(F.count("*"), F.bit_xor(F.xxhash64("companyId", F.to_json(F.struct(*VALUES, *COMPUTED.values())))))
    return table.groupBy("snapshotDate").agg(content.alias(name))


def rebuild(spark: SparkSession, history: DataFrame, new: DataFrame, table_path: str) -> DataFrame:
    """Upsert `new` and `history` into the table at `table_path`, writing only months that change."""
    table = read_or_empty(spark, table_path, spark.createDataFrame([], TABLE_SCHEMA).schema)
    merged = merge(new, history, table).checkpoint()
    changed = _month_digests(merged, "now").join(_month_digests(table, "before"), "snapshotDate", "left").filter(
        ~F.col("now").eqNullSafe(F.col("before"))).select("snapshotDate")
    (merged.join(changed, "snapshotDate", "left_semi").checkpoint()
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshotDate").parquet(table_path))
    return read_or_empty(spark, table_path, table.schema).select(*KEYS, *VALUES)
