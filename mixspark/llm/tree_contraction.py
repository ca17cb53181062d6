"""Sums over every subtree of a large tree by parallel tree contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixspark.session import materialize


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sum ``values`` (longs, never null) over the subtree of every node, its own included.

    ``tree`` has unique ids ``node``, ``parent`` (null for a root, else one of the nodes),
    ``depth`` (one more than the parent's) and ``values``. Returns ``node`` and the totals.

    Rounds alternate two steps. Rake removes all leaves and adds their totals to their parents.
    Compress cuts nodes with a single child out of their chains: the child takes over the
    grandparent and carries what the node held. Which nodes go depends on one bit of the depth,
    the next bit in each round, and never a node together with its parent. So the rounds grow with
    the logarithm of the tree's size, not with its depth. The removed nodes are then put back from
    the last round to the first, each with its child's total and its own share. A round is written
    to the shared checkpoint folder before the next begins; sums per parent are added up before
    the shuffle, so a parent may have any number of children.
    """
    held, carried, cut = ([f"{kind}_{v}" for v in values] for kind in ("held", "carried", "cut"))
    children = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
    live = tree.join(children, "node", "left").select(
        "node", "parent", "depth", F.coalesce("children", F.lit(0)).alias("children"),
        *[F.col(v).alias(h) for v, h in zip(values, held)], *[F.lit(0).cast("long").alias(c) for c in carried],
    )
    live = materialize(live, "tree-round")
    bits = max(1, int(live.agg(F.max("depth")).first()[0] or 0).bit_length())
    finished, removed = [], []
    while not live.isEmpty():
        finished.append(live.where("children = 0").select("node", *held))
        raked = materialize(_rake(live, held, carried), "tree-rake")
        live = materialize(_compress(raked, held, carried, cut, len(removed) % bits), "tree-round")
        removed.append(live.where("cut_node is not null").select("node", "cut_node", *cut))
        live = live.drop("cut_node", *cut)

    totals = finished.pop() if finished else live.select("node", *held)
    for leaves, cuts in zip(reversed([*finished, None]), reversed(removed)):
        # Children of this round's cut nodes were finished in later rounds, so their totals are known.
        back = cuts.join(totals, "node").select(F.col("cut_node").alias("node"), *[(F.col(h) + F.col(c)).alias(h) for h, c in zip(held, cut)])
        totals = materialize(totals.unionByName(back), "tree-totals")
        if leaves is not None:
            totals = totals.unionByName(leaves)
    return totals.select("node", *[F.col(h).alias(v) for v, h in zip(values, held)])


def _rake(live: DataFrame, held: list[str], carried: list[str]) -> DataFrame:
    """Take all leaves away and add what they hold to their parents."""
    leaf = F.col("children") == 0
    gains = live.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.when(~leaf, 1)).alias("left"), *[F.sum(F.when(leaf, F.col(h) + F.col(c)).otherwise(0)).alias(f"gain_{h}") for h, c in zip(held, carried)]
    )
    return live.join(gains, "node").select("node", "parent", "depth", F.col("left").alias("children"), *[(F.col(h) + F.col(f"gain_{h}")).alias(h) for h in held], *carried)


def _compress(nodes: DataFrame, held: list[str], carried: list[str], cut: list[str], bit: int) -> DataFrame:
    """Cut nodes with one child out of their chains; the child's row names the node that it replaces."""
    chosen = nodes.where((F.col("children") == 1) & F.col("parent").isNotNull() & (F.shiftright("depth", bit).bitwiseAND(F.lit(1)) == 1))
    gone = chosen.join(chosen.select(F.col("node").alias("parent")), "parent", "left_anti")
    above = gone.select(
        F.col("node").alias("cut_node"), F.col("parent").alias("cut_parent"),
        *[F.col(h).alias(x) for h, x in zip(held, cut)], *[F.col(c).alias(f"up_{c}") for c in carried],
    )
    kept = nodes.join(gone.select("node"), "node", "left_anti").join(above, F.col("parent") == F.col("cut_node"), "left")
    return kept.select(
        "node", F.coalesce("cut_parent", "parent").alias("parent"), "depth", "children", *held, "cut_node",
        *[(F.col(x) + F.col(c)).alias(x) for x, c in zip(cut, carried)],
        *[(F.col(c) + F.coalesce(F.col(x) + F.col(f"up_{c}"), F.lit(0))).alias(c) for c, x in zip(carried, cut)],
    )
