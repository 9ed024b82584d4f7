"""Boosted trees of many series at once. The series are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opskpi.operators import forecast, trees


@pytest.mark.parametrize("params", [trees.LEAD_TIME_TREES, trees.TURNOVER_RESIDUAL_TREES])
def test_a_model_never_depends_on_the_rest_of_its_batch(params):
    rng = np.random.default_rng(5)
    Xs = [rng.integers(0, 9, (n, 11)).astype(float) for n in (18, 40, 18, 7, 0)]
    ys = [rng.lognormal(3, 1, len(X)) for X in Xs]
    together = trees.fit_each(Xs, ys, params)
    asked = rng.integers(0, 9, (6, 11)).astype(float)
    for k, (X, y) in enumerate(zip(Xs, ys)):
        assert (together.predict(asked, k) == trees.fit(X, y, params).predict(asked)).all()
    assert together.predict(Xs[1], 1) == pytest.approx(ys[1], rel=0.5)


def test_rows_with_equal_features_share_a_leaf_and_leaves_hold_the_least_weight():
    rng = np.random.default_rng(7)
    X, y = rng.integers(0, 4, (60, 2)).astype(float), rng.normal(size=60)
    model = trees.fit_each([X], [y], trees.TreeParams(n_trees=1, learning_rate=1.0, reg_lambda=0.0, min_child_weight=5.0))
    predicted = model.predict(X)
    for value in np.unique(predicted):
        leaf = predicted == value
        assert leaf.sum() >= 5 and value == pytest.approx(y[leaf].mean())
        assert not (X[leaf][:, None] == X[~leaf][None]).all(axis=2).any()
    assert len(np.unique(predicted)) > 4


def test_many_series_are_dealt_over_more_tasks_than_the_session_has_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    companies = cores * forecast.SERIES_PER_TASK * 3
    months = F.explode(F.sequence(F.lit("2024-01-31").cast("date"), F.lit("2024-03-31").cast("date"), F.expr("interval 1 month")))
    series = spark.range(companies).select(F.col("id").alias("companyId"), months.alias("snapshotDate"), F.lit(1.0).alias("value"))
    sizes = forecast.packed_series(series, 3, "companyId").groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) >= 3 * cores and max(r["count"] for r in sizes) < 2 * forecast.SERIES_PER_TASK


def test_no_batch_of_a_task_is_left_with_a_few_series(spark):
    series = F.array(F.lit("2024-01-31").cast("date")).alias("dates"), F.array(F.lit(1.0)).alias("values")
    packed = spark.range(forecast.SERIES_AT_ONCE + 10, numPartitions=1).select(F.col("id").alias("companyId"), *series)
    sizes = forecast.for_each_batch(packed, lambda companies, batch: [(len(batch),)], T.StructType([T.StructField("size", T.LongType())]))
    found = [r["size"] for r in sizes.collect()]
    assert sum(found) == forecast.SERIES_AT_ONCE + 10 and forecast.SERIES_AT_ONCE / 2 < min(found) <= max(found) <= forecast.SERIES_AT_ONCE
