"""Phrases whose words stand together far more often than apart, from sorted suffix pointers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixspark.llm.bits import is_set, key_filter, width_for
from mixspark.llm.substring_dedup import join_words
from mixspark.llm.words import Words, mix, text_bytes, text_slices
from mixspark.session import materialize

#: Bytes that end a piece of text; no phrase goes across one.
PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_SEPARATORS = PIECE_ENDS | np.isin(np.arange(256), [0x20, 0x09])
#: Suffixes that one task sorts at once, about.
_BUCKET = 1 << 20
#: Words at most that are broadcast as hot, because their suffixes would fill a bucket.
_MAX_HOT = 1 << 22


def _words(batch: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    """The words of a slice of ``text, lang`` and a key for each, the same for equal words of one language."""
    words = Words(text_bytes(batch), _SEPARATORS, lower=True)
    langs = batch.column("lang").dictionary_encode()
    salts = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in langs.dictionary.to_pylist()], dtype=np.uint64)
    return words, mix(words.hashes + salts[langs.indices.to_numpy()][words.text_of])


def count_words(docs: DataFrame) -> DataFrame:
    """Every word of every language in ``docs (text, lang)`` with its key and frequency ``f``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=1 << 22):
            words, keys = _words(batch)
            _, at, times = np.unique(keys, return_index=True, return_counts=True)
            order = np.argsort(at)
            at, times = at[order], times[order]
            texts = join_words(words, at, np.ones(len(at), dtype=np.int64))
            langs = batch.column("lang").take(pa.array(words.text_of[at]))
            yield pa.RecordBatch.from_arrays([pa.array(keys[at].view(np.int64)), langs, texts, pa.array(times)], names=["key", "lang", "word", "f"])

    found = docs.mapInArrow(count, "key long, lang string, word string, f long")
    return found.groupBy("key", "lang", "word").agg(F.sum("f").alias("f"))


def frequent_prefixes(keys: np.ndarray, times: np.ndarray, least: int, whole: bool) -> tuple[np.ndarray, np.ndarray]:
    """Count the prefixes of suffixes by multikey three-way quicksort.

    ``keys`` holds one row for each depth and one column for each suffix, 0 past the end of a
    piece; ``times`` says how often each suffix occurs. Every step splits all open partitions
    at once, each by a pivot of its own into smaller, equal and greater keys at its depth. An
    equal partition goes on one word deeper, and its size is the count of the prefix it shares.
    Partitions below ``least`` are abandoned. Returns the prefixes of two or more words, in
    columns like ``keys``, and their counts; only those of full depth if ``whole``.
    """
    depths = len(keys)
    at = np.arange(keys.shape[1])
    sizes, depth = np.array([len(at)]), np.array([0])
    draws = np.random.default_rng(0)
    prefixes, counts = [], []
    while len(at):
        part = np.repeat(np.arange(len(sizes)), sizes)
        here = keys[depth[part], at]
        starts = np.cumsum(sizes) - sizes
        pivots = here[starts + (draws.random(len(sizes)) * sizes).astype(np.int64)][part]
        sides = [np.flatnonzero(here < pivots), np.flatnonzero(here > pivots), np.flatnonzero(here == pivots)]
        at = at[np.concatenate(sides)]
        sizes = np.concatenate([np.bincount(part[side], minlength=len(sizes)) for side in sides])
        deeper = np.arange(len(sizes)) >= 2 * len(depth)
        depth = np.tile(depth, 3) + deeper
        ends = np.cumsum(sizes)
        before = np.concatenate([[0], np.cumsum(times[at])])
        totals = before[ends] - before[ends - sizes]
        enough = totals >= least
        first = at[np.minimum(ends - sizes, len(at) - 1)]
        report = np.flatnonzero(enough & deeper & (depth >= (depths if whole else 2)))
        found = np.where(np.arange(depths)[:, None] < depth[report], keys[:, first[report]], np.uint64(0))
        real = whole | (found[depth[report] - 1, np.arange(len(report))] != 0)
        prefixes.append(found[:, real])
        counts.append(totals[report][real])
        keep = enough & (depth < depths)
        at = at[np.repeat(keep, sizes)]
        sizes, depth = sizes[keep], depth[keep]
    return np.concatenate([np.zeros((depths, 0), np.uint64), *prefixes], axis=1), np.concatenate([np.zeros(0, np.int64), *counts])


def count_phrases(docs: DataFrame, words: DataFrame, max_words: int, least: int) -> DataFrame:
    """Phrases of 2 to ``max_words`` words that occur ``least`` times or more, as word keys, with ``f``.

    Each place where two frequent words follow each other sends a pointer to its suffix, cut
    to ``max_words`` keys, to the bucket of its first word; equal suffixes of a slice travel as one.
    A hot first word is routed by two words, and after two hot words each prefix goes to a
    bucket of its own words and is counted only there, so no bucket depends on one phrase start.
    """
    spark = docs.sparkSession
    total, types = words.agg(F.sum("f"), F.count(F.when(F.col("f") >= least, 1))).first()
    buckets = (total or 0) // _BUCKET + 1
    hot_size = max(_BUCKET // 8, (total or 0) // _MAX_HOT)
    hot = np.sort(np.array([r.key for r in words.where(F.col("f") > hot_size).select("key").toLocalIterator()], dtype=np.int64).view(np.uint64))
    bits = width_for(types, 27)
    shared = spark.sparkContext.broadcast((key_filter(words.where(F.col("f") >= least), "key", bits), hot))

    def is_hot(keys: np.ndarray) -> np.ndarray:
        hot = shared.value[1]
        return hot[np.minimum(np.searchsorted(hot, keys), len(hot) - 1)] == keys if len(hot) else np.zeros(len(keys), dtype=bool)

    def suffixes(batch: pa.RecordBatch) -> np.ndarray:
        words, keys = _words(batch)
        piece = np.cumsum(PIECE_ENDS[words.buffer], dtype=np.uint32)[words.starts]
        known = is_set(shared.value[0], keys & np.uint64((1 << bits) - 1))
        out = np.zeros((max_words, len(keys)), dtype=np.uint64)
        inside = known
        out[0] = keys
        for d in range(1, min(max_words, len(keys))):
            inside = inside[:-1] & known[d:] & (piece[d:] == piece[:-d])
            out[d, : len(inside)] = np.where(inside, keys[d:], np.uint64(0))
        return out[:, known & (out[1] != 0)] if max_words > 1 else out[:, :0]

    def packed(found: np.ndarray) -> pa.RecordBatch:
        """One row for each bucket, with its suffixes sorted by first word."""
        hot_pairs = is_hot(found[0]) & is_hot(found[1])
        alone = [np.where(np.arange(max_words)[:, None] < d, found[:, hot_pairs & (found[d - 1] != 0)], np.uint64(0)) for d in range(2, max_words + 1)]
        routed = found[:, ~hot_pairs]
        found = np.concatenate([routed, *alone], axis=1)
        whole = np.arange(found.shape[1]) >= routed.shape[1]
        code = whole.astype(np.uint64)
        for row in found:
            code = mix(code * np.uint64(0x9E3779B97F4A7C15) + row)
        _, at, times = np.unique(code, return_index=True, return_counts=True)
        route = np.where(whole, code, np.where(is_hot(found[0]), mix(found[0] + mix(found[1])), found[0]))[at]
        bucket = (mix(route) % np.uint64(buckets)).astype(np.int64) * 2 + whole[at]
        order = np.lexsort((found[0, at], bucket))
        found, times, bucket = found[:, at[order]], times[order].astype(np.uint32), bucket[order]
        cuts = [*np.flatnonzero(np.diff(bucket, prepend=-1)).tolist(), len(bucket)]
        rows = list(zip(cuts, cuts[1:]))
        columns = [pa.array(bucket[cuts[:-1]]), pa.array([found[:, a:b].tobytes() for a, b in rows], pa.binary()), pa.array([times[a:b].tobytes() for a, b in rows], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["bucket", "suffixes", "times"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in text_slices(batches, max_bytes=1 << 22):
            held.append(suffixes(batch))
            size += held[-1].shape[1]
            if size > _BUCKET:
                yield packed(np.concatenate(held, axis=1))
                held, size = [], 0
        if size:
            yield packed(np.concatenate(held, axis=1))

    def sort(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x, np.uint64).reshape(max_words, -1) for x in table.column("suffixes").to_pylist()], axis=1)
        times = np.concatenate([np.frombuffer(x, np.uint32) for x in table.column("times").to_pylist()]).astype(np.int64)
        found, f = frequent_prefixes(keys, times, least, bool(table.column("bucket")[0].as_py() % 2))
        return pa.table({**{f"k{d}": pa.array(row.view(np.int64)) for d, row in enumerate(found)}, "f": pa.array(f)})

    columns = [f"k{d}" for d in range(max_words)]
    sent = docs.mapInArrow(send, "bucket long, suffixes binary, times binary")
    grams = sent.groupBy("bucket").applyInArrow(sort, ", ".join(f"{c} long" for c in columns) + ", f long")
    return grams.select(F.filter(F.array(*columns), lambda key: key != 0).alias("phrase"), "f")


def top_phrases(docs: DataFrame, top: int, max_words: int = 3, least: int = 10, inside_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language by how closely their words belong together.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line ends; words are
    parted by spaces and tabs. A candidate has 2 to ``max_words`` words and occurs ``a >= least``
    times, overlaps included. Cut into two parts that occur ``l`` and ``r`` times, it scores
    ``a * a / (l * r)`` in whole millionths; the worst cut counts, the earliest of equals. A
    candidate inside a longer one that has at least ``inside_percent`` of its occurrences goes.
    Returns ``lang, rank, phrase, a, l, r, n, score``, with ``n`` the words of the language.

    A null ``lang`` is ``und``; null and empty texts have no words; repeated rows count each time;
    equal scores are ranked by ``a``, then by phrase. Words are told apart by 64-bit hashes.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = materialize(count_words(docs), "words")
    grams = materialize(count_phrases(docs, words, max_words, least), "phrases")

    whole = lambda column: F.col(column).cast("decimal(20,0)")
    parts = words.where(F.col("f") >= least).select(F.array("key").alias("part"), "f", "lang").unionByName(grams.select(F.col("phrase").alias("part"), "f"), allowMissingColumns=True)
    cuts = grams.select("phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    left = parts.select(F.col("part").alias("first"), F.col("f").alias("l"), "lang")
    right = parts.select(F.col("part").alias("rest"), F.col("f").alias("r"))
    cuts = cuts.withColumn("first", F.slice("phrase", F.lit(1), F.col("k"))).withColumn("rest", F.slice("phrase", F.col("k") + 1, F.size("phrase")))
    scored = cuts.join(left, "first").join(right, "rest").withColumns({"aa": whole("a") * whole("a") * 1000000, "lr": whole("l") * whole("r")})
    worst = scored.groupBy("phrase").agg(F.max("lang").alias("lang"), F.min(F.struct(F.expr("aa div lr").alias("score"), "k", "a", "l", "r")).alias("cut"))
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.size("phrase") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.size("phrase") - n + 1), lambda i: F.slice("phrase", i, n))))
    longer = grams.where("size(phrase) > 2").select(F.explode(spans).alias("phrase"), "f").groupBy("phrase").agg(F.max("f").alias("longer"))
    kept = worst.join(longer, "phrase", "left").where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("cut.a"), F.lit(True))).select("phrase", "lang", "cut.*")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    first = kept.withColumn("place", F.rank().over(best)).where(F.col("place") <= top).drop("place")
    spelled = first.select("*", F.posexplode("phrase").alias("i", "key")).join(words.select("key", "word"), "key")
    texts = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "word"))), lambda w: w["word"]), " ")
    named = spelled.groupBy("phrase", "lang", "score", "a", "l", "r").agg(texts.alias("text")).drop("phrase").withColumnRenamed("text", "phrase")
    ranked = named.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
