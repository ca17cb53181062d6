"""Score texts with a Katz backoff model of word n-grams, without any table of n-grams.

Each token is dealt out by the word before it and takes along the words that lead up to it. All
n-grams that share a context then meet in one task, which counts them, works out their
probabilities and sums these by text. The tokens are dealt out twice, as discounts depend on all counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixspark.llm.words import Words, mix, text_bytes, text_slices
from mixspark.session import materialize

#: Counts up to this one are discounted.
_DISCOUNTED = 5
#: Keys of the end of a text and of the place before its first word.
_END, _START = np.uint64(1), np.uint64(2)
#: Tokens that one task works on, about.
_TASK_TOKENS = 1 << 21


def discounts(times: dict[int, int]) -> np.ndarray:
    """Good-Turing discounts of the counts 0 to 5, from how many types have each count.

    Where the types are too few for a sound estimate, half a count is taken off instead.
    """
    n = [times.get(r, 0) for r in range(_DISCOUNTED + 2)]
    out = np.array([1.0, *((r - 0.5) / r for r in range(1, _DISCOUNTED + 1))])
    if min(n[1:]) > 0:
        common = (_DISCOUNTED + 1) * n[-1] / n[1]
        turing = np.array([((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if common < 1 else 0 for r in range(1, _DISCOUNTED + 1)])
        if ((turing > 0) & (turing < 1)).all():
            out[1:] = turing
    return out


def _discounted(n: np.ndarray, discount: np.ndarray) -> np.ndarray:
    return n * discount[np.where(n <= _DISCOUNTED, n, 0).astype(np.int64)]


def _discounted_column(discount: np.ndarray) -> Column:
    n = F.col("n")
    return n * F.element_at(F.array(*map(F.lit, discount.tolist())), F.when(n <= _DISCOUNTED, n + 1).otherwise(1).cast("int"))


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def gram_key(context: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """The same value as Spark's ``xxhash64(context, lower)``, for arrays of 64-bit keys."""
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
    out = np.full(len(lower), 42, np.uint64)
    for part in (context, lower):
        out = (out + p5 + np.uint64(8)) ^ (_rotate(part * p2, 31) * p1)
        out = _rotate(out, 27) * p1 + p4
        out = (out ^ (out >> np.uint64(33))) * p2
        out = (out ^ (out >> np.uint64(29))) * p3
        out ^= out >> np.uint64(32)
    return out


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens of the texts, and how many each text has."""
    words = Words(text_bytes(batch), lower=True)
    return np.insert(words.hashes, words.first[1:], _END), words.counts + 1


def count_words(docs: DataFrame) -> DataFrame:
    """``key, n``: how often each token occurs in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            keys, n = np.unique(_tokens(batch)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class _Frequent:
    """The most frequent words, the commonest first, then the start of a text and a place for all other words.

    ``parts`` says over how many tasks the tokens behind a word are spread; ``order`` sorts the keys to ``ascending``.
    """

    keys: np.ndarray
    n: np.ndarray
    parts: np.ndarray
    order: np.ndarray
    ascending: np.ndarray

    @property
    def other(self) -> int:
        return len(self.keys) - 1

    def codes(self, keys: np.ndarray) -> np.ndarray:
        """Where each word stands in ``keys``."""
        words, of = np.unique(keys, return_inverse=True)
        at = np.minimum(np.searchsorted(self.ascending, words), self.other)
        return np.where(self.ascending[at] == words, self.order[at], self.other).astype(np.uint32)[of]


def frequent_words(words: DataFrame, size: int, task_tokens: float) -> _Frequent:
    """The ``size`` most frequent words at most, and all of equal count or none."""
    above, least = 0, 1
    for row in words.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        above += row["count"]
        if above > size:
            least = row["n"] + 1
            break
    top = words.where(F.col("n") >= least).toArrow()
    keys, n = top["key"].to_numpy().view(np.uint64), top["n"].to_numpy()
    falling = np.lexsort((keys, -n))
    keys, n = keys[falling], n[falling]
    parts = 1 + (n / max(1.0, task_tokens)).astype(np.int64)
    keys = np.append(keys, np.array([_START, 0], np.uint64))
    order = np.argsort(keys)
    return _Frequent(keys, np.append(n, [0, 0]), np.append(parts, [1, 1]), order, keys[order])


#: What a task gets of some texts: word codes, tokens of each text (doubled, plus one for training), texts, keys of rare words.
_PACKED = (np.uint32, np.uint32, np.uint64, np.uint64)


def _pack(arrays: list[np.ndarray]) -> bytes:
    """Arrays of the types ``_PACKED`` in few bytes. Those of equal weight lie together, as most high ones are 0."""
    raw = b"".join(np.ascontiguousarray(a, t).view(np.uint8).reshape(len(a), -1 if len(a) else 1).T.tobytes() for a, t in zip(arrays, _PACKED))
    return np.array([len(a) for a in arrays], np.int64).tobytes() + pa.compress(raw, "zstd", asbytes=True)


def _unpack(data: bytes) -> list[np.ndarray]:
    head = 8 * len(_PACKED)
    sizes = [int(n) * np.dtype(t).itemsize for n, t in zip(np.frombuffer(data[:head], np.int64), _PACKED)]
    raw = np.frombuffer(pa.decompress(data[head:], sum(sizes), "zstd", asbytes=True), np.uint8)
    return [np.ascontiguousarray(part.reshape(np.dtype(t).itemsize, -1).T).view(t).ravel() for part, t in zip(np.split(raw, np.cumsum(sizes)[:-1]), _PACKED)]


def deal_tokens(docs: DataFrame, frequent: Broadcast, buckets: int, width: int) -> DataFrame:
    """``bucket, data``: every token with the words before it, ``width`` in all, by the last word before it.

    What follows a very frequent word is spread by the word before that one.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = frequent.value
        start, other = common.other - 1, common.other
        for batch in text_slices(batches):
            tokens, sizes = _tokens(batch)
            text = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            codes = common.codes(tokens)
            before, last = (np.where(place >= i, np.roll(tokens, i), _START) for i in (2, 1))
            parts = common.parts[np.where(place >= 1, np.roll(codes, 1), start)]
            bucket = mix(last) % np.uint64(buckets)
            spread = np.flatnonzero(parts > 1)
            bucket[spread] = (bucket[spread] + mix(before[spread]) % parts[spread].astype(np.uint64)) % np.uint64(buckets)
            order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
            bucket, text, place = bucket[order], text[order], place[order]
            # Words before a token stand before it in the slice, too.
            lead = np.stack([np.where(place >= i, codes[order - i], np.uint32(start)) for i in range(width - 1, -1, -1)], axis=1)
            rare = lead == other
            rare_keys = tokens[(order[:, None] - np.arange(width - 1, -1, -1))[rare]]
            first = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets)))
            rare_first = np.append(0, np.cumsum(rare.sum(axis=1)))
            owner, training = batch.column("owner").to_numpy().view(np.uint64), batch.column("training").to_numpy(zero_copy_only=False)
            packed = []
            for lo, hi in zip(first, np.append(first[1:], len(order))):
                own, n = np.unique(text[lo:hi], return_counts=True)
                packed.append(_pack([lead[lo:hi].ravel(), 2 * n + training[own], owner[own], rare_keys[rare_first[lo] : rare_first[hi]]]))
            yield pa.RecordBatch.from_arrays([pa.array(bucket[first].astype(np.int32)), pa.array(packed, pa.binary())], names=["bucket", "data"])

    return docs.select("text", "owner", "training").mapInArrow(deal, "bucket int, data binary")


@dataclass(frozen=True)
class _Tokens:
    """Tokens with the words that lead up to them: ``words`` has a column for each, the token's own last."""

    words: np.ndarray
    text: np.ndarray
    training: np.ndarray
    n: np.ndarray  # how often the last word occurs; not known for rare ones
    rare: np.ndarray
    spread: np.ndarray

    def grams(self, order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Length of the n-grams that end at each token, from two words on, and keys of their contexts and of themselves.

        A context is the n-gram without its last word. Its key and that without the first word make the n-gram's key.
        """
        keys = list(self.words.T)
        for level in range(2, order + 1):
            context = keys[-2]
            keys = [gram_key(a, b) for a, b in zip(keys, keys[1:])]
            yield level, context, keys[-1]


def _read_tokens(packed: list[bytes], common: _Frequent, width: int) -> tuple[np.ndarray, Iterator[_Tokens]]:
    """Keys of the texts, and all tokens that one task got, in a few parts to save memory. Equal contexts are in one part."""
    codes, sizes, owners, rare = (np.concatenate(parts) for parts in zip(*map(_unpack, packed)))
    packed.clear()
    # Each rare word gets a code of its own, so that keys are looked up for one part at a time.
    codes[codes == common.other] = common.other + 1 + np.arange(len(rare), dtype=np.uint32)
    keys, codes = np.concatenate([common.keys, rare]), codes.reshape(-1, width)
    text, training = (np.repeat(x.astype(np.int32), sizes // 2) for x in (np.arange(len(sizes)), sizes % 2))
    part = (mix(keys) >> np.uint64(61)).astype(np.uint8)[codes[:, -2]]

    def parts() -> Iterator[_Tokens]:
        for i in range(8):
            at = np.flatnonzero(part == i)
            if len(at):
                words = codes[at]
                known = np.minimum(words, common.other)
                yield _Tokens(keys[words], text[at], training[at], common.n[known[:, -1]], words[:, -1] > common.other, common.parts[known[:, -2]] > 1)

    return owners, parts()


def _types(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each different key, and for every place the number of its key."""
    found, of = np.unique(keys, return_inverse=True)
    at = np.empty(len(found), np.int64)
    at[of] = np.arange(len(of))
    return at, of


def _count_grams(dealt: DataFrame, frequent: Broadcast, buckets: int, width: int, order: int) -> DataFrame:
    """How many n-grams of each length occur ``n`` times (``level, n, types``), and counts that several tasks share.

    These are of rare words (level 1) and of pairs behind very frequent words (level 2): ``bucket, level, context, lower, n``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, bucket = [], None
        for batch in batches:
            packed += batch.column("data").to_pylist()
            bucket = batch.column("bucket")[0].as_py() if batch.num_rows else bucket
        if not packed:
            return

        def rows(level: int, n: np.ndarray, **columns: np.ndarray | int) -> pa.RecordBatch:
            given = {"level": level, "n": n.astype(np.int64)} | columns
            return pa.RecordBatch.from_arrays([pa.array(np.broadcast_to(given[f], len(n))).cast(t) if f in given else pa.nulls(len(n), t) for f, t in fields.items()], names=list(fields))

        for tokens in _read_tokens(packed, frequent.value, width)[1]:
            words, of = np.unique(tokens.words[tokens.rare, -1], return_inverse=True)
            yield rows(1, np.bincount(of, tokens.training[tokens.rare], len(words)), bucket=bucket, context=0, lower=words.view(np.int64))
            for level, _, grams in tokens.grams(order):
                at, of = _types(grams)
                n = np.bincount(of, tokens.training)
                if level == 2:
                    shared = tokens.spread[at]
                    context, lower = np.ascontiguousarray(tokens.words[at[shared], -2:].T).view(np.int64)
                    yield rows(2, n[shared], bucket=bucket, context=context, lower=lower)
                    n = n[~shared]
                few, types = np.unique(n[(n > 0) & (n <= _DISCOUNTED + 1)], return_counts=True)
                yield rows(level, few, types=types)

    fields = {"level": pa.int32(), "n": pa.int64(), "types": pa.int64(), "bucket": pa.int32(), "context": pa.int64(), "lower": pa.int64()}
    return dealt.repartitionById(buckets, F.col("bucket")).mapInArrow(count, "level int, n long, types long, bucket int, context long, lower long")


def score_texts(docs: DataFrame, training: Column, order: int = 3, frequent: int = 1 << 20) -> DataFrame:
    """Log10 probability of each whole text of ``docs (doc_id, text)``; one row per row of ``docs``.

    The model learns from the rows where ``training`` holds (null: does not). Tokens are words
    in lower case (A-Z), parted by blanks, and one end for each text; a null text is empty.
    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words with one added to each count) and ``score``,
    by n-grams of up to ``order`` words. All n-grams count.

    The probability of a seen n-gram is its discounted share of its context's count. Any other
    has the context's backoff weight times the probability of the n-gram without its first word,
    and so on down to single words. A weight gives the mass that discounting left over to the
    words not seen behind the context, so that all probabilities behind it add up to one. A
    context without discounted n-grams gives up one count of its own for them.

    The ``frequent`` most frequent words are broadcast (32 bytes each) and stand as short numbers
    in what is shuffled; the number changes the size, not the scores. Rows of equal text are
    summed together and share the result.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    docs = docs.withColumn("owner", F.xxhash64("text"))
    spark, width = docs.sparkSession, max(3, order)
    words = materialize(count_words(docs.where("training")), "words", keep_shuffles=False)
    sums = words.agg(F.sum("n").alias("total"), F.count("*").alias("types")).first()
    total, types = sums["total"] or 0, sums["types"]
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // _TASK_TOKENS)
    common = spark.sparkContext.broadcast(frequent_words(words, frequent, total / buckets))
    # Counts are not of any text, so its key needs no room.
    unnamed = deal_tokens(docs.withColumn("owner", F.lit(0).cast("long")), common, buckets, width)
    counts = materialize(_count_grams(unnamed, common, buckets, width, order), "gram-counts", keep_shuffles=False)

    shared = counts.where("bucket is not null").drop("types")
    pairs = shared.where("level = 2").groupBy("context", "lower").agg(F.sum("n").alias("n")).where("n > 0")
    few = words.select(F.lit(1).alias("level"), "n", F.lit(1).alias("types")).unionByName(pairs.select(F.lit(2).alias("level"), "n", F.lit(1).alias("types")))
    few = few.unionByName(counts.where("bucket is null").select("level", "n", "types")).where(F.col("n") <= _DISCOUNTED + 1)
    few = few.groupBy("level", "n").agg(F.sum("types").alias("types")).collect()
    discount = [discounts({r["n"]: r["types"] for r in few if r["level"] == level}) for level in range(1, order + 1)]
    taken = sum((1 - discount[0][r["n"]]) * r["n"] * r["types"] for r in few if r["level"] == 1 and r["n"] <= _DISCOUNTED)
    # As many words are taken to be unseen as were seen; they share what discounting freed.
    unseen = max(taken, 0.5) / max(1, total) / max(1, types)

    # Sums over all pairs behind each word that is spread over tasks: a few for each task.
    chances = words.select(F.col("key").alias("lower"), (_discounted_column(discount[0]) / max(1, total)).alias("chance"))
    held = pairs.withColumn("held", _discounted_column(discount[1])) if order > 1 else pairs.withColumn("held", F.lit(0.0))
    spread = held.join(chances, "lower").groupBy("context").agg(F.sum("n").cast("double"), F.sum("held"), F.sum("chance")).toArrow()
    spread = [column.to_numpy() for column in spread.columns]
    spread = spark.sparkContext.broadcast([column[np.argsort(spread[0].view(np.uint64))] for column in spread])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, given = [], []
        for batch in batches:
            packed += batch.column("data").drop_null().to_pylist()
            given.append(batch.filter(batch.column("data").is_null()).select(["level", "context", "lower", "n"]))
        if not packed:
            return
        level, context, lower, n = (column.to_numpy() for column in pa.Table.from_batches(given).columns)
        lower = lower.view(np.uint64)
        given = np.where(level == 1, lower, gram_key(context.view(np.uint64), lower))
        by_key = np.argsort(given)
        given, n = given[by_key], n[by_key]
        owners, parts = _read_tokens(packed, common.value, width)
        sums = np.zeros((5, len(owners)))
        for tokens in parts:
            times = tokens.n
            times[tokens.rare] = n[np.searchsorted(given, tokens.words[tokens.rare, -1])]
            chance = np.where(times > 0, _discounted(times, discount[0]) / max(1, total), unseen)
            for level, contexts, grams in tokens.grams(order):
                at, of = _types(grams)
                seen = np.bincount(of, tokens.training)
                if level == 2:
                    shared = tokens.spread[at]
                    seen[shared] = n[np.searchsorted(given, grams[at[shared]])]
                chance = back_off(level, seen, contexts[at], chance[at], of, chance)
            for i, x in enumerate((np.log10(chance), np.log10(times + 1), times > 0, np.ones(len(times)), tokens.words[:, -1] == _END)):
                sums[i] += np.bincount(tokens.text, x, len(owners))
        yield pa.RecordBatch.from_arrays([pa.array(owners.view(np.int64)), *map(pa.array, sums)], names=["owner", "score", "base", "known", "tokens", "copies"])

    def back_off(level: int, n: np.ndarray, contexts: np.ndarray, lower: np.ndarray, of: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Probability of each token by n-grams one word longer than those of ``chance``.

        ``n``, ``contexts`` and ``lower``, the probability without the first word, are of each n-gram; ``of`` says which one ends at a token.
        """
        kept = _discounted(n, discount[level - 1])
        contexts, behind = np.unique(contexts, return_inverse=True)
        sums = np.stack([np.bincount(behind, x) for x in (n, kept, np.where(n > 0, lower, 0.0))])
        if level == 2:
            keys, *whole = spread.value
            _, here, there = np.intersect1d(contexts, keys.view(np.uint64), assume_unique=True, return_indices=True)
            sums[:, here] = [column[there] for column in whole]
        size, held, covered = sums
        factor = 1 / np.where(size - held < 1e-6 * size, size + 1, np.maximum(size, 1))
        weight = (1 - held * factor) / np.maximum(1 - covered, 1e-12)
        return np.where(n[of] > 0, (kept * factor[behind])[of], weight[behind][of] * chance)

    back = shared.withColumn("n", F.sum("n").over(Window.partitionBy("level", "context", "lower")))
    dealt = deal_tokens(docs, common, buckets, width)
    found = dealt.unionByName(back, allowMissingColumns=True).repartitionById(buckets, F.col("bucket"))
    found = found.mapInArrow(score, "owner long, score double, base double, known double, tokens double, copies double")
    found = found.groupBy("owner").agg(*[F.sum(c).alias(c) for c in ("score", "base", "known", "tokens", "copies")])
    n_tokens = F.col("tokens") / F.col("copies")
    return docs.drop("text").join(found, "owner").select(
        "doc_id",
        "training",
        n_tokens.cast("long").alias("n_tokens"),
        F.round(F.col("known") / F.col("copies")).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") / F.col("copies") - n_tokens * float(np.log10(total + types + 1))).alias("base_score"),
        (F.col("score") / F.col("copies")).alias("score"),
    )
