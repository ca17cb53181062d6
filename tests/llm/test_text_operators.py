"""Operators on texts against plain versions, row by row, on small odd tables."""

import math
import random
from collections import Counter

import numpy as np
from llm_plain import BLANK_WORDS, components, lower
from pyspark.sql import functions as F

from mixspark.llm import katz
from mixspark.llm.decontaminate import drop_leaked, find_leaks
from mixspark.llm.jaccard_join import keep_one_of_each, link_documents
from mixspark.llm.katz import discounts, gram_key, score_texts
from mixspark.llm.language_id import label_languages, train_language_model, training_sample
from mixspark.llm.license_scan import scan_licenses
from mixspark.llm.mixing import flattened_weights, mix_sources, source_sizes
from mixspark.llm.substring_dedup import remove_repeats
from mixspark.session import materialize


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_repeated_passages(docs, no_docs):
    data = [(r.doc_id, BLANK_WORDS.findall(r.text or "")) for r in docs.collect()]
    seen = Counter(tuple(w[i : i + 35]) for _, w in data for i in range(len(w) - 34))
    want = []
    for doc_id, w in data:
        gone = {i + j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(35)}
        want.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    assert sum(n for _, _, n, _ in want) > 500
    assert rows(remove_repeats(docs), "doc_id", "n_words", "n_removed", "kept_text") == sorted(want, key=repr)
    assert remove_repeats(no_docs).count() == 0


def test_shingle_groups(docs, no_docs):
    data = docs.select("doc_id", "text").collect()
    sets = []
    for r in data:
        w = BLANK_WORDS.findall(lower(r.text))
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()})
    links = [(a, b) for b in range(len(sets)) for a in range(b) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    label = components(len(sets), links)
    lowest = {k: min((r.doc_id for r, x in zip(data, label) if x == k and r.doc_id is not None), default=None) for k in label}
    want = sorted(((r.doc_id, len(s), lowest[k]) for r, s, k in zip(data, sets, label)), key=repr)
    assert len(links) > 20
    assert rows(link_documents(docs), "doc_id", "n_shingles", "component_id") == want
    # Small blocks and no broadcast take the other ways through a region.
    assert rows(link_documents(docs, region_shingles=300, max_broadcast_rows=0), "doc_id", "n_shingles", "component_id") == want
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({k for k, s in zip(label, sets) if s}) + sum(not s for s in sets)
    assert link_documents(no_docs).count() == 0


def test_different_texts_with_the_same_or_no_id_are_kept(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(12))
    data = [(None, text("a")), (None, text("b")), (None, text("b")), (None, text("c")), (7, text("d")), (7, text("e")), (7, text("e").upper()), (8, text("c"))]
    kept = keep_one_of_each(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.text.lower()) for r in kept) == [("7", text("d")), ("7", text("e")), ("8", text("c")), ("None", text("a")), ("None", text("b"))]


def test_model_scores(docs, no_docs):
    got = score_texts(docs, F.col("doc_id") % 4 != 1, frequent=30).collect()
    data = [(r.doc_id, [*BLANK_WORDS.findall(lower(r.text)), "\n"]) for r in docs.collect()]
    counts = Counter(w for doc_id, t in data if doc_id is not None and doc_id % 4 != 1 for w in t)
    total, types = sum(counts.values()), len(counts)
    want = sorted((repr(d), len(t), sum(counts[w] > 0 for w in t), round(sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in t), 4)) for d, t in data)
    assert sorted((repr(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got) == want
    assert {r.train_tokens for r in got} == {total}
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)
    # Frequent n-grams are looked up in another way than rare ones, which must not change any score.
    whole = score_texts(docs, F.col("doc_id") % 4 != 1).collect()
    learned = [t for doc_id, t in data if doc_id is not None and doc_id % 4 != 1]
    pairs = score_texts(docs, F.col("doc_id") % 4 != 1, order=2).collect()
    for order, scored in ((3, got), (3, whole), (2, pairs)):
        plain = _katz_scores(learned, [t for _, t in data], order)
        assert sorted((repr(r.doc_id), round(r.score, 4)) for r in scored) == sorted((repr(d), round(x, 4)) for (d, _), x in zip(data, plain))
    assert score_texts(no_docs, F.lit(True)).count() == 0
    assert score_texts(docs, F.lit(False)).count() == len(data)


def _katz_scores(train, ask, order):
    """The model word by word and recursively, straight from its definition."""
    grams = lambda t, k: zip(*([None] * (k - 1 - i) + t for i in range(k)))
    counts = [Counter(g for t in train for g in grams(t, k)) for k in range(1, order + 1)]
    kept = [{g: n * (d[n] if n <= 5 else 1) for g, n in c.items()} for c in counts for d in [discounts(Counter(c.values()))]]
    total = sum(counts[0].values())
    unseen = max(total - sum(kept[0].values()), 0.5) / total / len(counts[0])
    size, held, lower = Counter(), Counter(), Counter()

    def chance(g):
        k = len(g)
        if k == 1:
            return kept[0][g] / total if g in counts[0] else unseen
        context = g[:-1]
        if context not in size:
            return chance(g[1:])
        n = size[context] + (size[context] - held[context] < 1e-6 * size[context])
        return kept[k - 1][g] / n if g in counts[k - 1] else chance(g[1:]) * (1 - held[context] / n) / max(1 - lower[context], 1e-12)

    for k in range(2, order + 1):
        sums = Counter()
        for g in counts[k - 1]:
            sums[g[:-1]] += chance(g[1:])
        for g, n in counts[k - 1].items():
            size[g[:-1]] += n
            held[g[:-1]] += kept[k - 1][g]
        lower.update(sums)
    return [sum(math.log10(chance(g)) for g in grams(t, order)) for t in ask]


def test_model_scores_without_a_table_of_ngrams(spark, monkeypatch):
    # Made-up texts, in which one word is so frequent that several tasks share what follows it.
    rng = random.Random(5)
    texts = [[*(rng.choice(["of", f"w{rng.randrange(60)}"]) for _ in range(150)), "\n"] for _ in range(40)]
    stored = []

    def keep(df, label, **options):
        stored.append(materialize(df, label, **options))
        return stored[-1]

    monkeypatch.setattr(katz, "materialize", keep)
    df = spark.createDataFrame([(i, " ".join(t[:-1])) for i, t in enumerate(texts)], "doc_id long, text string")
    for frequent in (20, 1000):
        stored.clear()
        got = {r.doc_id: r.score for r in score_texts(df, F.col("doc_id") < 30, frequent=frequent).collect()}
        assert all(abs(got[i] - x) < 1e-6 for i, x in enumerate(_katz_scores(texts[:30], texts, 3)))
        assert stored[1].where("level = 2 and bucket is not null").count() > 0
        assert sum(table.count() for table in stored) < sum(map(len, texts)) / 4


def test_gram_keys_equal_those_of_spark(spark):
    left, right = np.array([0, 1, -5, 2**62], np.int64), np.array([7, -1, 0, 3], np.int64)
    df = spark.createDataFrame(list(zip(left.tolist(), right.tolist())), "a long, b long").select(F.xxhash64("a", "b").alias("k"))
    assert [r.k for r in df.collect()] == gram_key(left.view(np.uint64), right.view(np.uint64)).view(np.int64).tolist()


def test_model_probabilities_add_up(spark):
    # Every word of a tiny language after the same start; unseen words share the rest.
    train = [(i, t) for i, t in enumerate(["a b", "a b", "a c", "b a", "c c a", "a"])]
    ask = [(100, "a"), (101, "b"), (102, "c"), (103, ""), (104, "new")]
    df = spark.createDataFrame(train + ask + [(200 + i, f"a {w}".strip()) for i, w in enumerate(["a", "b", "c", "", "new"])], "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_texts(df, F.col("doc_id") < 100).collect()}
    assert score[101] < 0 and score[104] < score[101]
    # P(text) of "" is P(end | start): a distribution over all continuations never exceeds 1.
    assert 10 ** score[103] + sum(10 ** score[i] for i in (100, 101, 102)) < 1


def test_languages(docs, no_docs, spark):
    model = train_language_model(training_sample(docs.where("doc_id % 4 <> 0"), 50))
    got = label_languages(docs, model).collect()
    judged = [r for r in got if r.lang is not None and r.text is not None]
    assert sum(r.lang_pred == r.lang for r in judged) >= 0.95 * len(judged)
    assert {r.lang_pred for r in got if not any(c.isalpha() for c in r.text or "")} == {"und"}
    assert all(0 <= r.score <= 1 for r in got)
    mixed = spark.createDataFrame([("house water river stone light the of and maison pierre sous des une les chaque lumière",)], "text string")
    runs = label_languages(mixed, model).first().lang_runs
    assert [r.lang for r in runs] == ["en", "fr"] and abs(runs[0].n_words - 8) <= 1
    nothing = train_language_model(training_sample(no_docs, 50))
    assert {r.lang_pred for r in label_languages(docs, nothing).collect()} == {"und"}
    assert label_languages(no_docs, model).count() == 0


def test_licenses(spark, no_docs):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this fine software and associated documentation files"
    data = [(1, "Released under the MIT-License. under the mit license"), (2, "CC BY-NC 4.0"), (3, notice), (4, "the mit license under"), (5, None), (5, None), (6, ""), (7, "x " * 5000 + "Apache License, Version 2.0")]
    got = {r.doc_id: [(s.label, s.exact, s.first_word, s.last_word) for s in r.spans] for r in scan_licenses(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert got[1] == [("mit", True, 1, 4), ("mit", True, 5, 8)]
    assert got[2] == [("cc-by-nc", True, 0, 2)]
    assert [s[:2] for s in got[3]] == [("mit", False)]
    assert got[4] == got[5] == got[6] == []
    assert got[7] == [("apache-2", True, 5000, 5003)]
    assert scan_licenses(no_docs).count() == 0


def test_leaks(spark, docs, no_docs):
    item = " ".join(f"w{i}" for i in range(30))
    changed = " ".join("other" if i % 7 == 3 else f"W{i}," for i in range(30))
    loose = " ".join("other" if i % 3 == 0 else f"w{i}" for i in range(30))
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "too short")], "item_id long, text string")
    rows_ = [(1, f"before it {item} after"), (2, changed), (3, loose), (4, None), (5, "w0 w1 w2"), (None, item)]
    df = spark.createDataFrame(rows_, "doc_id long, text string").withColumn("row_key", F.lit(1))
    assert {(r.doc_id, r.item_id, r.first_token) for r in find_leaks(df, benchmark).collect()} == {(1, 1, 2), (2, 1, 0), (None, 1, 0)}
    assert rows(find_leaks(df, benchmark, max_seeds=5), "doc_id", "first_token") == rows(find_leaks(df, benchmark), "doc_id", "first_token")
    assert {r.doc_id for r in drop_leaked(df, benchmark).collect()} == {3, 4, 5}
    assert drop_leaked(docs, benchmark).count() == docs.count()
    assert drop_leaked(no_docs, benchmark).count() == 0 and find_leaks(df, benchmark.limit(0)).count() == 0


def test_mixing(spark, docs, no_docs):
    many = spark.range(6000).selectExpr("id as doc_id", "'some text' as text", "if(id % 6 = 0, null, if(id % 6 = 1, 'b', 'a')) as source", "7 as copy")
    targets = spark.createDataFrame([("a", 1.0), ("b", 1.0), (None, 2.0), ("gone", 0.0)], "source string, weight double")
    mixed = mix_sources(many, targets)
    share = {r.source: r["count"] / 6000 for r in mixed.groupBy("source").count().collect()}
    # Weight that no document can take is left out of the shares.
    assert abs(share["a"] - 0.25) < 0.03 and abs(share["b"] - 0.25) < 0.03 and abs(share[None] - 0.5) < 0.04
    assert rows(mixed, "doc_id", "copy") == rows(mix_sources(many.repartition(7), targets), "doc_id", "copy")
    assert mix_sources(docs, flattened_weights(source_sizes(docs))).columns == [*[c for c in docs.columns if c != "copy"], "copy"]
    assert mix_sources(no_docs, flattened_weights(source_sizes(no_docs))).count() == 0
