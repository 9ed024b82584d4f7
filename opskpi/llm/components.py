"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opskpi.llm.hot_groups import with_least
from opskpi.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    known = with_least(both, "high", "low", least=F.least("high", "low"))
    return known.filter("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    known = with_least(edges, "high", "low", least=F.col("low"))
    return known.select(F.when(F.col("low") > F.col("least"), F.col("low")).otherwise(F.col("high")).alias("high"),
                        F.col("least").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node it can reach, for every node of `links` (a, b).

    Large-star and small-star rounds alternate until the graph is a set of stars, which
    takes a number of rounds that grows with the logarithm of the nodes. The links of a node
    with very many neighbours are dealt over several tasks. Every round is written to
    shared storage. Loops, repeated links and nulls are harmless.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    edges, before = stored(edges, "components"), None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        edges = stored(_small_star(_large_star(edges)).distinct(), "components")
    roots = edges.select(F.col("low").alias("node")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        roots.withColumn("component", F.col("node")))
