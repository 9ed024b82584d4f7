"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of one key to one task. When a key is hot
(one item on a tenth of all shipment lines, say), that task does a tenth of
the whole job. `salted_join` finds the hot keys with a frequent-items sketch, then
spreads each hot key of the big side over `buckets` sub-keys and copies the
matching rows of the small side once per sub-key. Cold keys join as usual.

`spread_join` spreads every key. It suits a small side of few rows, such as one
per company, where copying all of them costs less than looking for hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def hot_keys(big: DataFrame, column: str, min_share: float = 0.01) -> list:
    """Values of `column` that may hold at least `min_share` of `big`'s rows.

    Spark's frequent-items sketch (`DataFrame.stat.freqItems`) finds them in
    one pass with memory bounded by 1 / `min_share` counters per task; it never
    misses a value above the share and may add a few below it, which are then
    salted needlessly but joined correctly. At most about 1 / `min_share`
    values reach the driver, whatever the data size.
    """
    found = big.select(column).stat.freqItems([column], support=min_share).first()
    return [v for v in (found[0] if found else []) if v is not None]


def spread_join(big: DataFrame, small: DataFrame, keys: list[str], how: str, spread_by: list[str],
                buckets: int = 32) -> DataFrame:
    """`big.join(small, keys, how)` with each key's rows spread over `buckets` tasks by the hash of `spread_by`."""
    if how not in ("inner", "left"):
        raise ValueError("spread_join supports inner and left joins")
    spread = big.withColumn(SALT, F.pmod(F.xxhash64(*spread_by), F.lit(buckets)).cast("int"))
    copies = small.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return spread.join(copies, keys + [SALT], how).drop(SALT)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    how: str,
    hot_on: str,
    spread_by: str,
    buckets: int = 32,
    hot: list | None = None,
    min_share: float = 0.01,
) -> DataFrame:
    """`big.join(small, keys, how)` with the hot values of `hot_on` spread over `buckets` tasks.

    `hot_on` is one of `keys`. `spread_by` is a column of `big` (ideally
    unique, such as a line id) whose hash picks the sub-key, so the split is
    deterministic and reproducible after a lost executor. `how` must keep
    `big`'s rows (inner or left).
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    if hot is None:
        hot = hot_keys(big, hot_on, min_share=min_share)
    if not hot:
        return big.join(small, keys, how)
    hot_flag = F.coalesce(F.col(hot_on).isin(hot), F.lit(False))
    big_salted = big.withColumn(
        SALT, F.when(hot_flag, F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))).otherwise(F.lit(0))
    )
    small_salted = small.withColumn(
        SALT, F.explode(F.when(hot_flag, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0))))
    )
    return big_salted.join(small_salted, keys + [SALT], how).drop(SALT)
