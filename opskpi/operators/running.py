"""Running totals over groups of any size.

A window over a whole group puts the group into one task. Here the group is cut into
blocks along its order, such as hours. Totals run within each block, and a second, small
window adds up the blocks before it. So a task never holds more than one block, or one row per
block of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Total:
    """An aggregate, and how the aggregates of two parts make that of both."""

    of: Callable[[Column], Column]
    both: Callable[[Column, Column], Column]


SUM = Total(F.sum, lambda a, b: a + b)
PRODUCT = Total(F.product, lambda a, b: a * b)
LEAST = Total(F.min, F.least)


def running(df: DataFrame, keys: list[str], block: str, order: str, totals: Mapping[str, tuple[Total, Column]],
            whole: Mapping[str, Column] | None = None) -> DataFrame:
    """`df` with a running total per entry of `totals`, and the sum over the whole group per entry of `whole`.

    `block` must rise with `order`. A total includes its own row and all rows of equal `order`. `keys` and `block` must not be null.
    """
    whole = whole or {}
    within = Window.partitionBy(*keys, block).orderBy(order)
    before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = df.groupBy(*keys, block).agg(
        *[t.of(c).alias(name) for name, (t, c) in totals.items()], *[F.sum(c).alias(name) for name, c in whole.items()])
    outside = blocks.select(
        *keys, block, *[t.of(F.col(name)).over(before).alias(f"_{name}") for name, (t, _) in totals.items()],
        *[F.sum(name).over(Window.partitionBy(*keys)).alias(name) for name in whole])
    inside = df.select("*", *[t.of(c).over(within).alias(name) for name, (t, c) in totals.items()])
    joined = inside.join(outside, [*keys, block])
    return joined.select(
        *df.columns, *whole, *[F.coalesce(t.both(F.col(f"_{n}"), F.col(n)), F.col(n)).alias(n) for n, (t, _) in totals.items()])
