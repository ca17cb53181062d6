"""Connected components of a link table, computed by joins on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixspark.session import materialize


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Label each node of ``links (a, b)`` with the smallest node that it can reach.

    Returns ``node, component``; nodes without a link to another node are left out. Each
    round hangs the neighbours of a node under its smallest neighbour, first the larger
    ones, then the smaller ones, until every component is a star. Rounds are written to the
    shared checkpoint folder, so a lost executor costs one round at most. The minimum per
    node is aggregated before the shuffle; a hub's many links are split by adaptive execution.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    for _ in range(max_rounds):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = large.distinct()
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        small = down.join(lowest, "a").select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b")))).alias("e"))
        edges = materialize(small.select("e.*").where("a <> b").distinct(), "links")
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select(F.col("b"), F.col("b")).distinct())
        state = new
    raise RuntimeError(f"links did not settle in {max_rounds} rounds")
