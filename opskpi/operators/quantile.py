"""Exact, linearly interpolated quantiles per group without gathering a group in one task.

Spark's exact `percentile` merges every distinct value of a group into one
buffer, so one company holding a third of all tasks would hold a third of all
durations in one task's memory. Here every group, whatever its size, takes the
same three steps:

1. `percentile_approx` gives two cut points close around the wanted rank. They
   split the group into the values below, between and above them.
2. Exact counts of the three parts tell which part holds each of the two ranks
   that the quantile lies between.
3. Only the values of those parts are ranked, with their counts. That is
   the narrow middle part but for tiny groups, where a neighbour can be needed.

The counts are exact, so the result is exact even if the cut points are poor.
Values meet their group's cut points in a join spread over sub-keys, never on
the bare group key. Interpolation is Spark's: at position q * (n - 1), between
the values of the floor and ceiling ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opskpi.operators.skew import spread_join


def exact_quantile(
    df: DataFrame,
    keys: list[str],
    value: str,
    q: float,
    alias: str = "quantile",
    accuracy: int = 10_000,
) -> DataFrame:
    """(keys..., sample_size, alias): the exact q-quantile of non-null `value` per group of non-null keys."""
    rows = df.select(*keys, F.col(value).alias("_x")).filter(F.col("_x").isNotNull())
    margin = 4.0 / accuracy
    cuts = F.percentile_approx("_x", F.array(F.lit(max(0.0, q - margin)), F.lit(min(1.0, q + margin))), accuracy)
    groups = rows.groupBy(*keys).agg(F.count("*").alias("sample_size"), cuts.alias("_cuts")).withColumn(
        "_pos", F.lit(q) * (F.col("sample_size") - 1))

    values = rows.groupBy(*keys, "_x").agg(F.count("*").alias("_c"))
    part = (F.col("_x") >= F.col("_cuts")[0]).cast("int") + (F.col("_x") > F.col("_cuts")[1]).cast("int")
    placed = spread_join(values, groups.select(*keys, "_cuts"), keys, "inner", spread_by=["_x"]).select(
        *keys, "_x", "_c", part.alias("_part"))

    by_part = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    low, high = F.floor("_pos"), F.ceil("_pos")
    holds = [(F.col("_start") <= rank) & (rank < F.col("_start") + F.col("_n")) for rank in (low, high)]
    wanted = (
        placed.groupBy(*keys, "_part").agg(F.sum("_c").alias("_n"))
        .withColumn("_start", F.sum("_n").over(by_part) - F.col("_n"))
        .join(groups.drop("_cuts"), keys, "inner").filter(holds[0] | holds[1])
        .select(*keys, "_part", "_start", "_pos", "sample_size")
    )
    in_part = Window.partitionBy(*keys, "_part").orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = spread_join(placed, wanted, [*keys, "_part"], "inner", spread_by=["_x"]).withColumn(
        "_end", F.col("_start") + F.sum("_c").over(in_part))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("_end") - F.col("_c") <= rank) & (rank < F.col("_end")), F.col("_x")))

    found = ranked.groupBy(*keys, "sample_size", "_pos").agg(value_at(low).alias("_v0"), value_at(high).alias("_v1"))
    interpolated = F.when(low == high, F.col("_v0")).otherwise(
        (high - F.col("_pos")) * F.col("_v0") + (F.col("_pos") - low) * F.col("_v1"))
    return found.select(*keys, "sample_size", interpolated.alias(alias))
