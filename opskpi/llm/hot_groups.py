"""Group values beside every row of the group, also where one group holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 64
PART = "_part"


def with_least(rows: DataFrame, key: str, spread_by: str, **values: Column) -> DataFrame:
    """`rows` with the smallest of each of `values` over all rows of the same `key`.

    Each group is dealt over PARTS parts by the hash of `spread_by`. A part finds its own smallest
    values, the at most PARTS results of a group are compared, and every part gets the
    answer back, so no task reads a whole large group. Rows with a null key are dropped.
    """
    dealt = rows.withColumn(PART, F.pmod(F.xxhash64(spread_by), F.lit(PARTS)))
    of_part = dealt.groupBy(key, PART).agg(*[F.min(value).alias(name) for name, value in values.items()])
    group = Window.partitionBy(key)
    of_group = of_part.select(key, PART, *[F.min(name).over(group).alias(name) for name in values])
    return dealt.join(of_group, [key, PART]).drop(PART)
