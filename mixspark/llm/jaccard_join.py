"""Group documents whose word shingles overlap, by a metric-space join under Jaccard distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from mixspark.llm.bits import is_set, key_filter, width_for
from mixspark.llm.components import connected_components
from mixspark.llm.words import Words, list_array, mix, text_bytes, text_slices
from mixspark.session import materialize

#: Smallest shingle hashes kept of each set to find its region.
_SKETCH = 128


def shingle_sets(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after the other, and the size of each set.

    A text of fewer than ``k`` words has its whole sequence as its only shingle.
    """
    hashes, at = words.ngrams(k)
    text = words.text_of[at]
    for n in range(1, k):
        short = np.flatnonzero(words.counts == n)
        sums = sum((mix(words.hashes[words.first[short] + i] + np.uint64(i)) for i in range(n)), np.zeros(len(short), np.uint64))
        hashes, text = np.concatenate([hashes, mix(sums + np.uint64(n))]), np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.bincount(text[new], minlength=len(words.counts))


def _sketches(shingle: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, sizes = shingle_sets(Words(text_bytes(batch), lower=True), shingle)
            ends = np.cumsum(sizes)
            rank = np.arange(len(hashes)) - np.repeat(ends - sizes, sizes)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
            whole = mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))
            small = hashes[rank < _SKETCH]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(sizes), pa.array(whole.view(np.int64)), list_array(small.view(np.int64), np.minimum(sizes, _SKETCH))], names=["doc_id", "text_key", "n_shingles", "node", "sketch"])

    return sketch


def shared_regions(sets: DataFrame, percent: int) -> DataFrame:
    """Put sets that may be linked in one region: ``node, region``; lone sets are left out.

    Pivots are shingles: a set lies at its smallest distance from the pivots that it holds, and
    linked sets hold most of their pivots in common. So a set with too few pivots known from
    other sets has no link. The others are also copied to the regions of as many pivots, rarest
    first, as a linked set may lack, plus one; linked sets then meet at a pivot at least.
    """
    size = F.size("sketch")
    # At least this many pivots are shared: all that the threshold asks for in a small set, half
    # in a sketch of a larger one, which misses a link with a chance below 1e-12.
    need = F.when(F.col("n_shingles") * 100 <= _SKETCH * percent, F.ceil(F.col("n_shingles") * percent / 100)).otherwise(F.floor(size / 2)).cast("int")
    pivots = sets.where("n_shingles > 0").select("node", need.alias("need"), size.alias("size"), F.explode("sketch").alias("pivot"))
    same = Window.partitionBy("pivot")
    known = pivots.withColumns({"sets": F.count("*").over(same), "low": F.min("node").over(same), "high": F.max("node").over(same)}).where("low < high")
    ranked = known.groupBy("node", "need", "size").agg(F.sort_array(F.collect_set(F.struct("sets", "pivot"))).alias("known"))
    unknown = F.col("size") - F.size("known")
    boundary = F.slice("known", 1, F.greatest(F.col("size") - F.col("need") + 1 - unknown, F.lit(0)))
    near = materialize(ranked.where(F.size("known") >= F.col("need")).select("node", F.explode(boundary).alias("p")).select("node", "p.pivot"), "regions")
    first = near.groupBy("pivot").agg(F.min("node").alias("first"))
    return connected_components(near.join(first, "pivot").select(F.col("node").alias("a"), F.col("first").alias("b"))).withColumnRenamed("component", "region")


def join_region(nodes: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, percent: int) -> np.ndarray:
    """For each set of a region, the index of a set that stands for its component.

    Pivot sets are taken one after the other and compared with all sets that the triangle
    inequality leaves: of two linked sets, the distances to an earlier pivot differ by no more
    than the threshold. Two sets of one component need no comparison, so once most sets hang
    together only those outside the largest component still have to serve as pivots.
    """
    ends = np.cumsum(sizes)
    starts = ends - sizes
    owner = np.repeat(np.arange(len(nodes)), sizes)
    label = np.arange(len(nodes))
    tried = np.zeros(len(nodes), dtype=bool)
    reach = 1 - percent / 100 + 1e-9
    earlier: list[np.ndarray] = []
    while True:
        largest = np.bincount(label).argmax()
        left = np.flatnonzero(~tried & (label != largest)) if tried.any() else np.arange(len(nodes))
        if not len(left):
            return label
        pivot = left[0]
        tried[pivot] = True
        window = (label != label[pivot]) & (sizes * 100 >= sizes[pivot] * percent) & (sizes[pivot] * 100 >= sizes * percent)
        for distance in earlier:
            window &= np.abs(distance - distance[pivot]) <= reach
        if len(earlier) >= 4 and not window.any():
            continue
        chosen = slice(None) if len(earlier) < 4 else window[owner]
        own = hashes[starts[pivot] : ends[pivot]]
        place = np.minimum(np.searchsorted(own, hashes[chosen]), len(own) - 1)
        common = np.bincount(owner[chosen][own[place] == hashes[chosen]], minlength=len(nodes))
        union = sizes + sizes[pivot] - common
        if len(earlier) < 4:
            earlier.append(1 - common / union)
        linked = np.unique(label[window & (common * 100 >= union * percent)])
        if len(linked):
            label[np.isin(label, linked)] = label[pivot]


def link_documents(docs: DataFrame, shingle: int = 5, percent: int = 80, region_shingles: int = 4_000_000, max_filter_bits: int = 28, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Group ``docs (doc_id, text)`` whose shingle sets overlap by at least ``percent`` of their union.

    Returns one row per row of ``docs``: ``doc_id``, ``text_key`` (hash of ``doc_id`` and
    text), ``n_shingles``, ``component_id``, the smallest ``doc_id`` reachable by links,
    itself included, and ``component``, a key of the group that holds for null and repeated
    ``doc_id`` too (one for all texts without shingles). Shingles are distinct runs of ``shingle`` words in lower case (A-Z),
    parted by blanks; a shorter text is one shingle, and a text without words or null has none
    and is linked with nothing.

    Texts with equal sets count as one. Sets are first brought into regions by pivot
    shingles (:func:`shared_regions`), since most texts are at distance 1 from each other and
    from any pivot text. Each region is then joined exactly in one task
    (:func:`join_region`). A region of more than ``region_shingles`` shingles is cut into
    blocks of sets and every pair of blocks joined on its own, so memory stays bounded.

    The full sets of texts in regions are made in a second pass; a broadcast bit array of at
    most ``2 ** max_filter_bits`` bits (32 MB) spares the others the shuffle. Their regions are
    broadcast up to ``max_broadcast_rows`` rows and joined by a shuffle beyond that.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_key"))
    schema = keyed.drop("text").schema.add("n_shingles", "long").add("node", "long").add("sketch", ArrayType(LongType()))
    sets = materialize(keyed.mapInArrow(_sketches(shingle), schema), "shingles")
    regions = shared_regions(sets, percent)

    # One text for each set in a region, and its shingles once more in full.
    chosen = sets.join(regions, "node").groupBy("node", "region").agg(F.min(F.struct("text_key", "n_shingles")).alias("one"))
    chosen = materialize(chosen.select("node", "region", "one.*"), "region-texts")
    blocks = chosen.groupBy("region").agg(F.ceil(F.sum("n_shingles") / region_shingles).cast("int").alias("blocks"))
    placed = chosen.join(blocks, "region").withColumn("own", F.pmod("node", "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("text_key", "node", "region", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    bits = width_for(chosen.count(), max_filter_bits)
    wanted = docs.sparkSession.sparkContext.broadcast(key_filter(chosen, "text_key", bits))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("text_key").to_numpy().view(np.uint64) & np.uint64((1 << bits) - 1)
            for part in text_slices([batch.filter(pa.array(is_set(wanted.value, keys)))]):
                hashes, sizes = shingle_sets(Words(text_bytes(part), lower=True), shingle)
                sets = np.split(hashes, np.cumsum(sizes)[:-1])
                yield pa.RecordBatch.from_arrays([part.column("text_key"), pa.array([s.tobytes() for s in sets], pa.binary())], names=["text_key", "hashes"])

    def join(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node")
        hashes = [np.frombuffer(h, dtype=np.uint64) for h in group["hashes"]]
        nodes = group["node"].to_numpy()
        label = join_region(nodes, np.array([len(h) for h in hashes]), np.concatenate(hashes), percent)
        return pd.DataFrame({"a": nodes, "b": nodes[label]})

    full = keyed.select("text", "text_key").mapInArrow(full_sets, "text_key long, hashes binary")
    placed = F.broadcast(placed) if placed.count() <= max_broadcast_rows else placed
    links = full.join(placed, "text_key").drop("text_key").groupBy("region", "a", "b").applyInPandas(join, "a long, b long")
    components = connected_components(links)
    slim = sets.select("doc_id", "text_key", "n_shingles", "node")
    labelled = slim.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = labelled.groupBy("component").agg(F.min("doc_id").alias("lowest"))
    return labelled.join(lowest, "component").select("doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("doc_id")).alias("component_id"), "component")


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group: the one whose ``doc_id`` names the group.

    Groups are told apart by their texts, so different texts with the same ``doc_id`` or none stay. Of rows with that ``doc_id`` and equal text one stays, as does one of each group without
    any ``doc_id``. Documents without words are kept.
    """
    linked = link_documents(docs, **options)
    best = linked.where("n_shingles > 0").groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("best"))
    keys = materialize(best.select("best.text_key"), "kept-texts")
    numbered = docs.withColumn("_text_key", F.xxhash64("doc_id", "text"))
    chosen = numbered.join(keys.withColumnRenamed("text_key", "_text_key"), "_text_key", "left_semi").dropDuplicates(["_text_key"]).select(*docs.columns)
    wordless = docs.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return chosen.union(wordless)
