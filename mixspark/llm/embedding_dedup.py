"""Link near-equal embeddings by product quantisation with an exact rerank."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixspark.llm.components import connected_components
from mixspark.session import materialize

_CODES = 16
_LINKS = "node long, links long, low long"


@dataclass
class Quantiser:
    """``centroids`` of the inverted lists and, for each subspace, code words of the residuals."""

    centroids: np.ndarray
    codewords: np.ndarray

    def encode(self, unit: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of each vector's residual, and the distance between vector and code."""
        parts = split(unit - self.centroids[home], len(self.codewords))
        codes = np.stack([nearest(p, c) for p, c in zip(parts, self.codewords)], axis=1)
        errors = [p - c[codes[:, i]] for i, (p, c) in enumerate(zip(parts, self.codewords))]
        return codes.astype(np.uint8), np.sqrt(sum((e**2).sum(axis=1) for e in errors))


def split(x: np.ndarray, parts: int) -> list[np.ndarray]:
    """Cut vectors into ``parts`` subspaces of equal width; the width must divide evenly."""
    return np.split(x, parts, axis=1)


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


def k_means(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        home = nearest(x, centres)
        size = np.bincount(home, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, home, x)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def fit_quantiser(sample: np.ndarray, lists: int, seed: int = 0) -> Quantiser:
    """Fit lists and code words to a sample of unit vectors."""
    rng = np.random.default_rng(seed)
    centroids = k_means(sample, lists, rng)
    width = sample.shape[1]
    parts = next(p for p in (8, 7, 6, 5, 4, 3, 2, 1) if width % p == 0)
    residuals = split(sample - centroids[nearest(sample, centroids)], parts)
    books = [k_means(r, _CODES, rng) for r in residuals]
    return Quantiser(centroids, np.stack(books))


def link_embeddings(embeddings: DataFrame, min_cosine: float = 0.95, list_size: int = 1000, sample_size: int = 20_000, margin: float = 4.0, block: int = 4000) -> DataFrame:
    """Link rows of ``embeddings (vec_id, embedding)`` whose cosine is at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly) and
    ``component_id`` (smallest ``vec_id`` reachable by links, itself included). Vectors that
    are null, zero or hold null or non-finite parts link with nothing, and vectors of different
    lengths don't link. Rows with the same vector are linked to each other and handled as one.

    For each length, lists and codes are fitted on about ``sample_size`` vectors; all are
    indexed. A vector is stored in the list of its nearest centroid and looked up in every list whose border is
    nearer than ``margin`` standard deviations of a linked vector's offset in that direction,
    so that practically no link is missed. In a list, table-lookup distances, widened by the
    stored coding error, drop the rest; the cosine of those left is computed in double
    precision. Long lists are cut into blocks of about ``block`` vectors and each pair of
    blocks is its own group, so memory stays bounded.
    """
    spark = embeddings.sparkSession
    parts = F.col("embedding")
    sound = F.forall(parts, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(parts, lambda x: x != 0)
    keyed = materialize(embeddings.select("vec_id", F.when(F.coalesce(sound, F.lit(False)), F.transform(parts, lambda x: x.cast("double"))).alias("v")).withColumn("node", F.when(F.col("v").isNotNull(), F.xxhash64("v"))), "vectors")
    classes = materialize(keyed.where("size(v) > 0").groupBy("node").agg(F.first("v").alias("v"), F.count("*").alias("n"), F.min("vec_id").alias("lowest")), "vector-classes")
    found = spark.createDataFrame([], _LINKS)
    for width, count in classes.groupBy(F.size("v").alias("width")).count().orderBy("width").collect():
        if count > 1:
            found = found.union(_search_width(classes.where(F.size("v") == width), width, count, min_cosine, list_size, sample_size, margin, block))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("low").alias("b")))
    labelled = classes.select("node", "n", "lowest").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = labelled.groupBy("component").agg(F.min("lowest").alias("component_id"))
    result = labelled.join(lowest, "component").join(links, "node", "left").select("node", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id")
    return keyed.select("vec_id", "node").join(result, "node", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def _search_width(classes: DataFrame, width: int, count: int, min_cosine: float, list_size: int, sample_size: int, margin: float, block: int) -> DataFrame:
    """Links among ``count`` different vectors of one length, as ``search_list`` returns them."""
    spark = classes.sparkSession
    drawn = classes.where(F.pmod("node", F.lit(1 << 30)) < min(1 << 30, (sample_size << 30) // count)).select("v").toArrow()["v"]
    sample = _unit(np.stack(drawn.to_numpy() if len(drawn) else [classes.first()["v"]]))
    shared = spark.sparkContext.broadcast(fit_quantiser(sample, max(1, count // list_size)))
    reach = np.sqrt(2 - 2 * min_cosine)
    border = margin * reach / np.sqrt(width)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for the list that stores a vector and one for each list where it is looked up."""
        centroids = shared.value.centroids
        norms = (centroids**2).sum(axis=1)
        # A few rows at a time, as each is compared with all lists.
        step = max(1, (1 << 21) // len(centroids))
        for batch in (whole.slice(lo, step) for whole in batches for lo in range(0, whole.num_rows, step)):
            vectors = np.stack(batch.column("v").to_numpy(zero_copy_only=False))
            far = norms - 2 * _unit(vectors) @ centroids.T
            home = far.argmin(axis=1)
            apart = np.sqrt(np.maximum(norms[home][:, None] + norms - 2 * centroids[home] @ centroids.T, 1e-12))
            row, where = np.nonzero((far - far[np.arange(len(home)), home][:, None]) / (2 * apart) <= border)
            rows, lists = np.concatenate([np.arange(len(home)), row]), np.concatenate([home, where])
            stored = np.arange(len(rows)) < len(home)
            taken = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([pa.array(lists, pa.int32()), pa.array(stored), *(taken.column(c) for c in ("node", "n", "v"))], names=["list", "stored", "node", "n", "v"])

    placed = materialize(classes.mapInArrow(place, "list int, stored boolean, node long, n long, v array<double>"), "vector-lists")
    sizes = placed.groupBy("list").agg(F.ceil(F.count_if("stored") / block).cast("int").alias("stores"), F.ceil(F.count_if(~F.col("stored")) / block).cast("int").alias("lookups"))
    own, other = F.pmod("node", F.when(F.col("stored"), F.col("stores")).otherwise(F.col("lookups"))), F.when(F.col("stored"), F.col("lookups")).otherwise(F.col("stores"))
    blocks = placed.join(sizes, "list").where("stores > 0").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), other - 1)))
    blocks = blocks.select("list", "stored", "node", "n", "v", F.when(F.col("stored"), F.col("own")).otherwise(F.col("other")).alias("a"), F.when(F.col("stored"), F.col("other")).otherwise(F.col("own")).alias("b"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        return search_list(shared.value, group, min_cosine)

    return materialize(blocks.groupBy("list", "a", "b").applyInPandas(search, _LINKS), "vector-links")


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def search_list(quantiser: Quantiser, group: pd.DataFrame, min_cosine: float, batch: int = 256) -> pd.DataFrame:
    """Links between the looked-up and the stored vectors of one group.

    Returns for each node with links how many rows it is linked to here (``links``) and, for
    the components, the smallest node that it reaches within this group (``low``).
    """
    stored, asked = group[group["stored"]], group[~group["stored"]]
    if not len(stored) or not len(asked):
        return pd.DataFrame({"node": [], "links": [], "low": []}).astype("int64")
    base, query = _unit(np.stack(stored["v"])), _unit(np.stack(asked["v"]))
    base_id, query_id, rows = stored["node"].to_numpy(), asked["node"].to_numpy(), stored["n"].to_numpy()
    home = np.full(len(base), group["list"].iloc[0])
    codes, error = quantiser.encode(base, home)
    reach = np.sqrt(2 - 2 * min_cosine) + error + 1e-9
    pairs = []
    for lo in range(0, len(query), batch):
        part = query[lo : lo + batch]
        distance = np.zeros((len(part), len(base)))
        for i, (sub, book) in enumerate(zip(split(part - quantiser.centroids[home[0]], len(quantiser.codewords)), quantiser.codewords)):
            table = ((sub[:, None] - book[None]) ** 2).sum(axis=2)
            distance += table[:, codes[:, i]]
        a, b = np.nonzero(distance <= reach**2)
        close = (part[a] * base[b]).sum(axis=1) >= min_cosine
        pairs.append(np.stack([a[close] + lo, b[close]]))
    a, b = np.concatenate(pairs, axis=1)
    other = query_id[a] != base_id[b]
    a, b = a[other], b[other]
    nodes, index = np.unique(np.concatenate([query_id[a], base_id[b]]), return_inverse=True)
    left, right = index[: len(a)], index[len(a) :]
    low = np.arange(len(nodes))
    while True:
        least = np.minimum(low[left], low[right])
        new = low.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if (new == low).all():
            break
        low = new
    return pd.DataFrame({"node": nodes, "links": np.bincount(left, rows[b], len(nodes)).astype("int64"), "low": nodes[low]})
