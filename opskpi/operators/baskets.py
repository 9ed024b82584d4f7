"""Sets of items that are often shipped on the same task.

Items below the wanted share can't be part of such a set and are dropped before baskets
are gathered. At most (mean basket size / share) items are left, which bounds both the
broadcast list of them and every basket. Spark's FP-growth then finds the sets.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_SHARE = 1 / 2_000
SETS_SCHEMA = "items array<bigint>, item_count int, task_count bigint, lift double"


def shipped_together(lines: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Every set of two or more items on at least two tasks and `least_share` of all tasks.

    `lines` has logistics_id and item_id; lines without a task are ignored and repeated lines count once.
    `lift` tells how many times more often the items meet than if they were shipped independently.
    """
    spark = lines.sparkSession
    pairs = lines.filter(F.col("logistics_id").isNotNull() & F.col("item_id").isNotNull()).select("logistics_id", "item_id").distinct().checkpoint()
    tasks = pairs.select("logistics_id").distinct().count()
    least = max(2, math.ceil(round(tasks * least_share, 6)))
    frequent = F.broadcast(pairs.groupBy("item_id").agg(F.count("*").alias("n")).filter(F.col("n") >= least).checkpoint())
    baskets = pairs.join(frequent, "item_id").groupBy("logistics_id").agg(F.collect_set("item_id").alias("items")).filter(
        F.size("items") > 1).select("items").checkpoint()
    count = baskets.count()
    if not count:
        return spark.createDataFrame([], SETS_SCHEMA)
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / count), numPartitions=max(
        spark.sparkContext.defaultParallelism, baskets.rdd.getNumPartitions())).fit(baskets)
    sets = model.freqItemsets.filter(F.size("items") > 1).select(F.sort_array("items").alias("items"), F.col("freq").alias("task_count"))
    by_chance = sets.select("*", F.explode("items").alias("item_id")).join(frequent, "item_id").groupBy("items", "task_count").agg(
        F.product(F.col("n") / F.lit(float(tasks))).alias("share"))
    return by_chance.select("items", F.size("items").alias("item_count"), "task_count",
                            (F.col("task_count") / F.lit(float(tasks)) / F.col("share")).alias("lift"))
