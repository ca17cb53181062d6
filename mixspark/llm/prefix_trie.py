"""The trie of conversations that begin alike, with what each shared beginning saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixspark.llm.tree_contraction import subtree_totals
from mixspark.session import materialize

#: Turn numbers that one task orders together, so that a very long conversation is shared out.
_BLOCK = 4096
_ID = "decimal(38,0)"


def running_total(turns: DataFrame, value: F.Column, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` over a conversation's turns up to each row.

    Turns are ordered by ``turn`` (null first), then role and text, in blocks of turn numbers;
    what earlier blocks add up to is joined where a conversation has more than one.
    """
    turns = turns.withColumn("_block", F.floor(F.col("turn") / _BLOCK)).withColumn("_value", value)
    so_far = Window.partitionBy("conv_id", "_block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = turns.groupBy("conv_id", "_block").agg(F.sum("_value").alias("_sum"))
    before = sums.select("conv_id", F.col("_block").alias("_in"), F.sum("_sum").over(earlier).alias("_before")).where("_before is not null")
    joined = turns.alias("t").join(before.alias("b"), (F.col("t.conv_id") == F.col("b.conv_id")) & F.col("_block").eqNullSafe(F.col("_in")), "left")
    total = F.sum("_value").over(so_far) + F.coalesce("_before", F.lit(0))
    return joined.select("t.*", "_before").withColumn(name, total).drop("_block", "_value", "_before")


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with ``place``, each turn's number from 1 within its conversation."""
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turns = conversations.where("conv_id is not null").select("conv_id", "turn", *text)
    return running_total(turns, F.lit(1).cast("long"), "place")


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's sorted conversation ids, in a stream that holds no whole list."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running = None, None
        for batch in batches:
            done = []
            rows = zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist())
            for node, group in groupby(rows, key=lambda row: row[0]):
                ids = ",".join(str(conv_id) for _, conv_id in group).encode()
                if node == last:
                    running.update(b"," + ids)
                    continue
                if last is not None:
                    done.append((last, running.hexdigest()))
                last, running = node, hashlib.sha256(ids)
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in done], pa.string()), pa.array([x for _, x in done], pa.string())], names=["node", "ends_sha256"])
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([running.hexdigest()])], names=["node", "ends_sha256"])

    ordered = ends.repartition("node").sortWithinPartitions("node", "conv_id").select(F.col("node").cast("string").alias("node"), "conv_id")
    return ordered.mapInArrow(digest, "node string, ends_sha256 string").withColumn("node", F.col("node").cast(_ID))


def prefix_trie(conversations: DataFrame, turnless: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of the conversations, the empty one included.

    ``conversations`` has ``conv_id, turn, role, text``; ``turnless`` may list further
    ``conv_id`` values that count although they have no turns. Turns are ordered by ``turn``,
    null first, then by role and text. A null role or text counts as empty, repeated rows are
    turns of their own, rows without ``conv_id`` belong to no conversation, other columns are
    ignored, and without any conversation there is no node.

    A node is named by its smallest member ``conv_id`` and its ``depth`` in turns.
    ``parent_conv_id`` names its parent; ``n_convs`` counts its members and ``n_children`` its
    children; ``n_leaves`` counts the childless nodes of its subtree, and ``saved_tokens`` the
    words there that need not be processed again when shared beginnings are cached;
    ``ends_sha256`` digests the sorted ids of the members that end there.

    Beginnings are told apart by sums of 97-bit hashes of turns and their places. Members that end at
    one node are sorted by Spark and hashed as a stream, since the digest needs them in order.
    """
    turns = numbered_turns(conversations)
    # Two hashes make one number of up to 29 digits, so sums over a billion turns fit.
    content = F.xxhash64("place", "role", "text").cast(_ID) * 10**10 + F.pmod(F.xxhash64("text", "role", "place"), F.lit(10**10))
    turns = running_total(turns.withColumn("content", content.cast(_ID)), F.col("content"), "node")
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    steps = materialize(turns.select("conv_id", "place", F.col("node").cast(_ID).alias("node"), (F.col("node") - F.col("content")).cast(_ID).alias("parent"), words.alias("words")), "trie-turns")

    members = steps.select("conv_id")
    if turnless is not None:
        members = members.union(turnless.where("conv_id is not null").select("conv_id"))
    members = members.distinct()
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(F.lit(0).cast(_ID).alias("node"), F.lit(None).cast(_ID).alias("parent"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("words"))
    nodes = steps.groupBy("node", "parent", F.col("place").alias("depth")).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"))
    nodes = nodes.unionByName(root)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    tree = tree.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")})
    tree = materialize(tree.drop("words"), "trie")

    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"])
    last = steps.groupBy("conv_id").agg(F.max_by("node", "place").alias("node"))
    ends = _end_digests(members.join(last, "conv_id", "left").withColumn("node", F.coalesce("node", F.lit(0).cast(_ID))))
    parents = tree.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    out = tree.drop("n_leaves", "saved_tokens").join(totals, "node").join(ends, "node", "left").join(parents, "parent", "left")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return out.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
