"""Label the language of every word with a linear-chain conditional random field."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixspark.llm.words import NOT_ALPHANUMERIC, Words, mix, text_bytes, text_slices

UNKNOWN = "und"
_FEATURE_BITS = 18


@dataclass
class LanguageModel:
    """Feature weights ``(2**18, languages)`` and transition probabilities ``(from, to)``."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(words: Words, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features of the words ``at``: pairs of (indexes into ``at``, one feature number for each).

    The word itself (its place in the learned lexicon), its first and last one to four bytes,
    and every run of three bytes in it.
    """
    start, end = words.starts[at], words.ends[at]
    size = end - start

    def numbered(kind: int, has: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return has, (mix(words.substring_hashes(lo, hi) + np.uint64(kind)) >> np.uint64(64 - _FEATURE_BITS)).astype(np.int64)

    yield numbered(0, np.arange(len(at)), start, end)
    for n in range(1, 5):
        has = np.flatnonzero(size > n)
        yield numbered(n, has, start[has], start[has] + n)
        yield numbered(10 + n, has, end[has] - n, end[has])
    has, n = np.flatnonzero(size >= 3), 0
    while len(has):
        yield numbered(20, has, start[has] + n, start[has] + n + 3)
        n += 1
        has = has[size[has] >= n + 3]


def forward_backward(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's label probabilities, and the expected transitions, over many texts at once.

    ``scores`` has a row of label scores for each word; text ``i`` has the rows
    ``first[i]:first[i + 1]``. Texts are stepped through together, the longest first.
    """
    local = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf)) if len(scores) else scores
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = first[:-1][order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest + 1), side="left")
    ahead, behind = np.empty_like(local), np.ones_like(local)
    state = np.full((len(sizes), local.shape[1]), 1.0 / local.shape[1], dtype=local.dtype)
    for t in range(longest):
        n = active[t]
        rows = begin[:n] + t
        state = (state[:n] @ transitions if t else state[:n]) * local[rows]
        state /= state.sum(axis=1, keepdims=True)
        ahead[rows] = state
    expected = np.zeros_like(transitions, dtype=np.float64)
    state = np.ones((len(sizes), local.shape[1]), dtype=local.dtype)
    for t in range(longest - 2, -1, -1):
        n = active[t + 1]
        rows = begin[:n] + t
        after = local[rows + 1] * state[:n]
        back = after @ transitions.T
        now = ahead[rows]
        expected += transitions * (now.T @ (after / (now * back).sum(axis=1, keepdims=True)))
        state[:n] = back / back.sum(axis=1, keepdims=True)
        behind[rows] = state[:n]
    both = ahead * behind
    return both / both.sum(axis=1, keepdims=True), expected


def training_sample(labelled: DataFrame, docs_per_language: int, bytes_per_language: int = 4 << 20) -> list[tuple[str, str]]:
    """About ``docs_per_language`` different whole texts of each language, chosen by hash, with their label.

    Copies of a text count once. Every language gives at least one text, and further ones only
    up to ``bytes_per_language`` together, as the sample goes to the driver.
    """
    labelled = labelled.where("lang is not null and length(text) > 0").select("text", "lang", F.pmod(F.xxhash64("text"), F.lit(1 << 62)).alias("draw"))
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"), F.min("draw").alias("first")).collect()
    shares = [(r.lang, max(r.first + 1, min(1 << 62, (docs_per_language << 62) // r.texts))) for r in sizes]
    if not shares:
        return []
    limit = F.create_map(*[F.lit(x) for pair in shares for x in pair])
    drawn = labelled.where(F.col("draw") < limit[F.col("lang")]).dropDuplicates(["lang", "draw"])
    so_far = F.sum(F.octet_length("text")).over(Window.partitionBy("lang").orderBy("draw"))
    drawn = drawn.withColumns({"bytes": so_far, "place": F.row_number().over(Window.partitionBy("lang").orderBy("draw"))})
    rows = drawn.where((F.col("bytes") <= bytes_per_language) | (F.col("place") == 1)).select("text", "lang").toArrow()
    return sorted(zip(rows["text"].to_pylist(), rows["lang"].to_pylist()))


def train_language_model(sample: list[tuple[str, str]], sequences: int = 1500, length: int = 64, steps: int = 40, seed: int = 0) -> LanguageModel:
    """Fit the field on code-switched sequences spliced from labelled texts.

    Every 16 words on average a sequence jumps to a random place of the sample, so the
    transitions learn both to stay within a language and to leave it.
    """
    languages = sorted({lang for _, lang in sample})
    k = max(1, len(languages))
    words = Words([text.encode() for text, _ in sample], NOT_ALPHANUMERIC, lower=True)
    weights = np.zeros((1 << _FEATURE_BITS, k), dtype=np.float32)
    stay = np.full((k, k), 1.0 / k)
    if not len(words.hashes):
        return LanguageModel(languages, weights, stay)
    rng = np.random.default_rng(seed)
    label = np.repeat(np.array([languages.index(lang) for _, lang in sample]), words.counts)
    starts = [np.flatnonzero(label == i) for i in range(k)]
    last = np.zeros(len(label), dtype=bool)
    last[words.first[1:][words.counts > 0] - 1] = True
    place = np.empty((sequences, length), dtype=np.int64)
    fresh = lambda n: np.array([starts[i][int(u * len(starts[i]))] for i, u in zip(rng.choice([i for i in range(k) if len(starts[i])], n), rng.random(n))], dtype=np.int64)
    place[:, 0] = fresh(sequences)
    for t in range(1, length):
        jump = last[place[:, t - 1]] | (rng.random(sequences) < 1 / 16)
        place[:, t] = place[:, t - 1] + 1
        place[jump, t] = fresh(int(jump.sum()))
    place = place.ravel()
    truth = np.eye(k)[label[place]]
    first = np.arange(0, len(place) + 1, length)
    observed = np.zeros((k, k))
    inside = np.arange(len(place)) % length < length - 1
    np.add.at(observed, (label[place][:-1][inside[:-1]], label[place][1:][inside[:-1]]), 1)

    _, at, word = np.unique(words.hashes[place], return_index=True, return_inverse=True)
    groups = list(word_features(words, place[at]))
    used, compact = np.unique(np.concatenate([f for _, f in groups]), return_inverse=True)
    owner = np.concatenate([has for has, _ in groups])
    theta, log_move = np.zeros((len(used), k)), np.zeros((k, k))
    seen_theta, seen_move = np.full_like(theta, 1e-8), np.full_like(log_move, 1e-8)
    gather = lambda index, values, n: np.stack([np.bincount(index, values[:, i], n) for i in range(k)], axis=1)
    for _ in range(steps):
        scores = gather(owner, theta[compact], len(at))[word]
        move = np.exp(log_move)
        posterior, expected = forward_backward(scores, first, move)
        up = gather(compact, gather(word, truth - posterior, len(at))[owner], len(used)) / len(place) - 1e-6 * theta
        up_move = (observed - expected) / len(place) - 1e-6 * log_move
        seen_theta += up**2
        seen_move += up_move**2
        theta += 0.2 * up / np.sqrt(seen_theta)
        log_move += 0.2 * up_move / np.sqrt(seen_move)
    weights[used] = theta
    return LanguageModel(languages, weights, np.exp(log_move))


def _has_letter(text: bytes | None) -> bool:
    return bool(text) and (re.search(rb"[A-Za-z]", text) is not None or any(c.isalpha() for c in text.decode()))


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_runs`` to ``docs``, from its column ``text`` alone.

    ``lang_pred`` is the language with most words expected in the text and ``score`` its share
    of them; of equal shares the first by name wins. ``lang_runs`` lists the stretches of one
    language: ``first_word`` (from 0), ``n_words`` and ``lang``. A text that is null or has no
    letter gets ``und``, 0.0 and no runs, as does every text if the model knows no language.
    Columns of ``docs`` with the names of the new ones are replaced.
    """
    docs = docs.drop("lang_pred", "score", "lang_runs")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        k = len(model.languages)
        move = model.transitions.astype(np.float32)
        for batch in text_slices(batches):
            texts = text_bytes(batch)
            words = Words(texts, NOT_ALPHANUMERIC, lower=True)
            judged = np.array([k > 0 and _has_letter(t) for t in texts])
            shares = np.zeros((len(texts), max(1, k)))
            runs = np.zeros(0, np.int64)
            if k and len(words.hashes):
                _, at, word = np.unique(words.hashes, return_index=True, return_inverse=True)
                scores = np.zeros((len(at), k), dtype=np.float32)
                for has, feature in word_features(words, at):
                    scores[has] += model.weights[feature]
                posterior, _ = forward_backward(scores[word], words.first, move)
                text_of = words.text_of
                shares = np.stack([np.bincount(text_of, posterior[:, i], len(texts)) for i in range(k)], axis=1)
                shares /= np.maximum(words.counts, 1)[:, None]
                best = posterior.argmax(axis=1)
                new_run = np.ones(len(best), dtype=bool)
                new_run[1:] = (best[1:] != best[:-1]) | (text_of[1:] != text_of[:-1])
                runs = np.flatnonzero(new_run & judged[text_of])
            winner = np.where(judged, shares.argmax(axis=1), k)
            score = np.where(judged, np.minimum(shares.max(axis=1), 1.0), 0.0)
            if len(runs):
                ends = np.append(np.flatnonzero(new_run)[1:], len(best))[np.searchsorted(np.flatnonzero(new_run), runs)]
                fields = [pa.array(runs - words.first[text_of[runs]]), pa.array(ends - runs), pa.array(names[best[runs]], pa.string())]
                counts = np.bincount(text_of[runs], minlength=len(texts))
            else:
                fields, counts = [pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.string())], np.zeros(len(texts), int)
            stretches = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.StructArray.from_arrays(fields, names=["first_word", "n_words", "lang"]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names[winner], pa.string()), pa.array(score), stretches], names=[*batch.schema.names, "lang_pred", "score", "lang_runs"])

    schema = docs.limit(0).selectExpr("*", "'' as lang_pred", "0D as score", "cast(null as array<struct<first_word:long,n_words:long,lang:string>>) as lang_runs").schema
    return docs.mapInArrow(predict, schema)
