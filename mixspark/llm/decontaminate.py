"""Find benchmark passages in training text, changed words included, by spaced seeds."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixspark.session import materialize

#: Seed shapes: the positions that are compared. Those left out may hold any word. An item takes
#: the first group that finds it whatever words are changed; single words always do.
MASKS = (
    ((0, 1, 2, 4, 5), (0, 1, 3, 7, 8)),
    ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4)),
    ((0, 1, 2),),
    ((0, 1),),
    ((0,),),
)

#: Words between the starts of two pieces of a long text.
_PIECE = 400


def finds_all(masks: tuple[tuple[int, ...], ...], width: int, changed: int) -> bool:
    """Whether some mask fits between any ``changed`` words of ``width``."""
    while math.comb(width, changed) > 20_000:  # one half has at most half of the changes
        width, changed = width // 2, changed // 2
    placed = [{at + o for o in m} for m in masks for at in range(width - m[-1])]
    return all(any(p.isdisjoint(gone) for p in placed) for gone in combinations(range(width), changed))


def masks_for(width: int, min_share: float, masks=MASKS) -> tuple[tuple[int, ...], ...]:
    """The masks for passages of ``width`` words of which ``min_share`` must agree."""
    changed = width - next(n for n in range(1, width + 1) if n >= min_share * width)
    return next(group for group in (*masks, ((0,),)) if finds_all(group, width, changed))


def tokens(text: Column) -> Column:
    """Words in lower case, parted by white space and ASCII punctuation."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), "")


def _pieces(df: DataFrame, span: int) -> DataFrame:
    """Cut ``tokens`` into pieces, as rows: ``tokens``, ``start`` (the piece's first word) and ``n_tokens`` of the whole text.

    Pieces overlap, so that all words up to ``span`` away from any word stand in one of them.
    Each hit holds its piece, so long texts would otherwise need memory by the square of their length.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size("tokens") - 1, F.lit(0)), F.lit(_PIECE))
    pieces = F.transform(starts, lambda at: F.struct(at.alias("start"), F.slice("tokens", at + 1, _PIECE + 2 * span).alias("tokens")))
    return df.select(*[c for c in df.columns if c != "tokens"], F.size("tokens").alias("n_tokens"), F.inline(pieces))


def _seeds(df: DataFrame, masks: dict[tuple[int, ...], Column]) -> DataFrame:
    """One row for each position of ``tokens`` and mask that fits there: ``at`` (from 0) and the ``seed`` hash.

    ``masks`` says for each mask which rows use it.
    """
    used = sorted({o for m in masks for o in m})
    shifted = F.arrays_zip(*[F.slice("tokens", o + 1, F.size("tokens")).alias(f"t{o}") for o in used])
    placed = df.select("*", F.posexplode(shifted).alias("at", "w"))
    hashes = [F.when(wanted & F.col("w")[f"t{m[-1]}"].isNotNull(), F.xxhash64(F.lit(",".join(map(str, m))), *[F.col("w")[f"t{o}"] for o in m])) for m, wanted in masks.items()]
    return placed.select(*df.columns, "at", F.explode(F.array(*hashes)).alias("seed")).where("seed is not null")


def find_leaks(docs: DataFrame, benchmark: DataFrame, masks=MASKS, min_share: float = 0.8, span: int = 20, max_seeds: int = 200_000) -> DataFrame:
    """Places where a text of ``docs (doc_id, text)`` repeats a passage of ``benchmark (item_id, text)``.

    Returns one row for each document row, item and alignment: ``doc_id, row_key, item_id,
    first_token`` (where the item's first word falls in the text, negative if it is cut off),
    ``n_same``, the most words that agree in any ``span`` consecutive item words, and ``n_item``,
    the item's length. A passage counts if, word by word in place, at least
    ``min_share`` of some ``span`` consecutive item words agree (of the whole item if it is
    shorter), so replaced words don't hide it. ``row_key`` is a hash of ``doc_id`` and text;
    rows equal in both give one row here. Texts and items without words are never reported.

    Each mask hashes the words at its fixed positions and skips the others. Items are given
    masks by their length (:func:`masks_for`), so that every passage that counts shares a hash
    with its item; masks that no item needs are not hashed in ``docs``. The hashes of
    test items are joined to those of all training positions. They are broadcast, at most
    ``max_seeds`` rows at a time; a larger benchmark is joined in several such blocks. A
    row holds 64-bit hashes of the item words up to ``span`` away, all that a passage around it
    can reach, so its size doesn't grow with the item. These words are compared after a hit.
    """
    items = benchmark.select("item_id", tokens(F.col("text")).alias("tokens")).where(F.size("tokens") > 0).distinct()
    width = F.least(F.lit(span), F.size("tokens"))
    users: dict[tuple[int, ...], list[int]] = {}
    for row in items.select(width.alias("width")).distinct().collect():
        for mask in masks_for(row.width, min_share, masks):
            users.setdefault(mask, []).append(row.width)
    users = users or {(0,): [1]}
    # ``near``: the item's words around the seed, of which ``lead`` stand before it.
    hashed = lambda words: F.transform(words, lambda word: F.xxhash64(word))
    lead = F.least(F.col("at"), F.lit(span - 1))
    near = hashed(F.slice("tokens", F.col("at") - lead + 1, lead + span))
    width = F.least(F.lit(span), F.col("n_tokens"))
    seeds = _seeds(_pieces(items, span), {m: width.isin(widths) for m, widths in users.items()})
    seeds = materialize(seeds.select("seed", "item_id", (F.col("start") + F.col("at")).alias("offset"), lead.alias("lead"), near.alias("near"), F.col("n_tokens").alias("n_item")).distinct(), "seeds")
    blocks = max(1, -(-seeds.count() // max_seeds))
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), tokens(F.col("text")).alias("tokens"))
    placed = _seeds(_pieces(texts, span), dict.fromkeys(users, F.lit(True)))

    place = F.col("at") - F.col("lead")
    skipped = F.greatest(-place, F.lit(0))
    passage = F.slice("tokens", F.greatest(place, F.lit(0)) + 1, F.greatest(F.size("near") - skipped, F.lit(0)))
    same = F.zip_with(hashed(passage), F.slice("near", skipped + 1, F.size("near")), lambda a, b: F.when(a == b, 1).otherwise(0))
    width = F.least(F.lit(span), F.col("n_item"))
    stretches = F.sequence(F.lit(1), F.greatest(F.size("near") - width + 1, F.lit(1)))
    most = lambda s: F.array_max(F.transform(stretches, lambda i: F.aggregate(F.slice(s, i, width), F.lit(0), lambda total, x: total + x)))
    # Words are compared once, however often their number is asked for.
    counts = F.transform(F.array(same), most)
    found = None
    for block in range(blocks):
        part = seeds.where(F.pmod("seed", F.lit(blocks)) == block) if blocks > 1 else seeds
        # The check is a generator, not a filter, so that Spark leaves it above the join: inside
        # it, every position would be copied with its whole text before the hashes are compared.
        enough = F.explode(F.filter(counts, lambda n: n >= F.lit(min_share) * width))
        hits = placed.join(F.broadcast(part), "seed").select("doc_id", "row_key", "item_id", (F.col("start") + F.col("at") - F.col("offset")).alias("first_token"), "n_item", enough.alias("n_same"))
        found = hits if found is None else found.union(hits)
    alignment = ["doc_id", "row_key", "item_id", "first_token"]
    return found.groupBy(*alignment, "n_item").agg(F.max("n_same").alias("n_same")).select(*alignment, "n_same", "n_item")


def drop_leaked(docs: DataFrame, benchmark: DataFrame, min_words: int = 8, **options) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark passage (see :func:`find_leaks`).

    Only passages in which at least ``min_words`` words agree count, since a shorter item, such
    as one common word, stands in many texts that have nothing to do with the benchmark. They
    are counted within ``span`` words, so ``min_words`` must not be larger than that.
    """
    found = find_leaks(docs, benchmark, **options).where(F.col("n_same") >= min_words)
    leaked = materialize(found.select("row_key").distinct(), "leaked")
    return docs.join(leaked, F.xxhash64(docs["doc_id"], docs["text"]) == leaked["row_key"], "left_anti")
