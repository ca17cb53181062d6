"""Mix document sources to target weights by Poisson replication."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixspark.session import materialize

#: Largest mean that is drawn at once.
_MEAN = 8.0


def source_sizes(docs: DataFrame, source: str = "source") -> DataFrame:
    """Bytes of text in each source, the null source included; an empty text counts as one byte."""
    return docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.greatest(F.coalesce(F.octet_length("text"), F.lit(0)), F.lit(1))).alias("size"))


def flattened_weights(sizes: DataFrame, power: float = 0.7) -> DataFrame:
    """Target weights that raise small sources: each source's size to ``power``."""
    return sizes.select("source", F.pow("size", F.lit(power)).alias("weight"))


def poisson_count(uniform: Column, mean: Column) -> Column:
    """The Poisson quantile of ``uniform`` (0 to 1), how many values of the running distribution it reaches, for a mean of up to ``_MEAN``."""
    steps = math.ceil(_MEAN + 12 * math.sqrt(_MEAN) + 20)
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), F.lit(0).alias("n"))

    def step(s: Column, k: Column) -> Column:
        p = s["p"] * mean / k
        return F.when(s["sum"] <= uniform, F.struct(p.alias("p"), (s["sum"] + p).alias("sum"), k.alias("n"))).otherwise(s)

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step, lambda s: s["n"])


def mix_sources(docs: DataFrame, targets: DataFrame, source: str = "source", epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """Repeat or drop whole documents so that sources take their target share of the text.

    ``targets`` has ``source, weight``; a null source is a source of its own, and one without
    a weight is left out, as is one of weight 0. The result holds about ``epochs`` times the
    text of ``docs``. A source's mean repetition rate is its target bytes over its own bytes,
    however small the source is.

    Each document's count is the Poisson quantile of a number hashed from ``seed`` and the
    document (its ``doc_id`` and text), so a retried task and a rerun give the same copies;
    rows equal in both get the same count. A large mean is drawn as the sum of several counts
    with smaller means, which has the same distribution. Copies are numbered in ``copy`` and lie in random
    order over all partitions, which also spreads a source that holds most rows. Other columns
    stay as they are; columns named ``copy`` are replaced.
    """
    sizes = materialize(source_sizes(docs, source), "source-sizes")
    wanted = targets.where("weight > 0").select(F.col("source").alias("_source"), "weight")
    kept = materialize(sizes.join(wanted, F.col("source").eqNullSafe(F.col("_source"))), "source-rates")
    if kept.isEmpty():
        return docs.drop("copy").withColumn("copy", F.lit(0)).where(F.lit(False))
    scale = epochs * sizes.agg(F.sum("size")).first()[0] / kept.agg(F.sum("weight")).first()[0]
    rates = kept.select("_source", (F.col("weight") / F.col("size") * scale).alias("mean"))
    # The document's own columns stay together in ``row``, whatever their names are.
    rows = docs.drop("copy").select(F.struct("*").alias("row"), F.col(source).alias("of"), "doc_id", "text")
    draws = F.greatest(F.lit(1), F.ceil(F.col("mean") / _MEAN)).cast("int")

    def count(draw: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), draw, "doc_id", "text"), 11) / F.lit(float(1 << 53))
        return poisson_count(uniform, F.col("mean") / draws)

    total = F.aggregate(F.sequence(F.lit(1), draws), F.lit(0), lambda sum_, draw: sum_ + count(draw))
    counted = rows.join(rates, F.col("of").eqNullSafe(F.col("_source"))).withColumn("count", total).where("count > 0")
    copies = counted.select("row", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"), "doc_id", "text")
    placed = copies.select("row", "copy", F.xxhash64(F.lit(seed + 1), "doc_id", "text", "copy").alias("place"))
    return placed.repartition("place").sortWithinPartitions("place").select("row.*", "copy")
