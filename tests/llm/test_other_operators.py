"""Url rules, embedding links, archive revisits and the pipeline on small odd tables."""

import datetime as dt
import math
import random

from llm_plain import components
from pyspark.sql import functions as F

import corpus_pipeline
from mixspark.llm.embedding_dedup import link_embeddings
from mixspark.llm.url_filter import judge_urls
from mixspark.llm.warc_revisits import canonical_url, resolve_revisits


def test_url_rules(spark):
    rules = spark.createDataFrame([("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("example.org/en/1", "allow"), (None, "block")], "rule string, action string")
    want = {
        "https://A.Example.ORG/es/x?y#z": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "http://example.org/en/123": ("example.org", "/en/123", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.com#http://example.org/es/": ("example.com", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x") for u in want], "url string, rule string")
    for size in (1000, 1):
        assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules, max_rules=size).collect()} == want
    assert judge_urls(pages.limit(0), rules).count() == 0 and judge_urls(pages, rules.limit(0)).where("rule is null").count() == len(want)


def test_embedding_links(spark):
    rng = random.Random(5)
    vectors = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(120)]
    vectors += [[x + rng.gauss(0, 0.12) for x in vectors[i % 7]] for i in range(60)]
    vectors += [vectors[3], vectors[3], [2 * x for x in vectors[3]]]
    odd = [None, [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], []]
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))
    links = [(a, b) for b in range(len(vectors)) for a in range(b) if cosine(vectors[a], vectors[b]) >= 0.95]
    label = components(len(vectors), links)
    want = {i: (sum(i in x for x in links), label[i]) for i in range(len(vectors))} | {len(vectors) + i: (0, len(vectors) + i) for i in range(len(odd))}
    df = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>").withColumn("n", F.lit(9))
    for options in ({}, {"list_size": 30, "block": 10}):
        assert {r.vec_id: (r.n_links, r.component_id) for r in link_embeddings(df, **options).collect()} == want
    assert link_embeddings(df.where("vec_id < 0")).count() == 0


def test_revisits(spark):
    at = lambda minute: dt.datetime(2024, 5, 1, 10, 0) + dt.timedelta(minutes=minute)
    data = [
        ("a", "response", "http://www.x.org/p/", at(0), {"ETag": "1", "Server": "s"}, "first"),
        ("b", "response", "https://x.org/p?utm_source=q", at(30), {"ETag": "2", "Date": "old"}, "second"),
        ("r1", "revisit", "http://x.org/p#top", at(20), {"etag": "1", "Server": "new", "Date": "now"}, None),
        ("r2", "revisit", "http://x.org/p", at(500), {"etag": "2"}, None),
        ("r3", "revisit", "http://x.org/p", at(31), {"etag": "1"}, None),
        ("r4", "revisit", "http://x.org/p", at(0), None, None),
        ("r5", "revisit", None, at(40), {}, None),
        ("r6", "revisit", "http://x.org/p", None, {}, None),
        ("r7", "revisit", "http://x.org/p", at(40), None, None),
        ("q", "request", "http://x.org/p", at(1), {}, None),
    ]
    df = spark.createDataFrame(data, "record_id string, type string, url string, captured_at timestamp, headers map<string,string>, body string")
    got = {r.record_id: r for r in resolve_revisits(df).collect()}
    assert {k: (r.status, r.response_id, r.body) for k, r in got.items()} == {
        "r1": ("resolved", "a", "first"), "r2": ("resolved", "b", "second"), "r3": ("validator_mismatch", None, None),
        "r4": ("no_response", None, None), "r5": ("no_response", None, None), "r6": ("no_response", None, None), "r7": ("resolved", "b", "second"),
    }
    assert got["r1"].headers == {"etag": "1", "server": "s", "date": "now"}
    assert resolve_revisits(df.limit(0)).count() == 0
    urls = spark.createDataFrame([("HTTP://WWW.X.org/A?b=1&utm_x=2#c",)], "u string")
    assert urls.select(canonical_url(F.col("u"))).first()[0] == "x.org/A?b=1"


def test_pipeline_stages(spark, docs, small_dir):
    columns = docs.columns
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        for table in (kept, kept.limit(0)):
            out = stage(spark, table, small_dir)
            assert set(columns) <= set(out.columns), name
            n = out.count()
            assert n <= table.count() or name == "mix", name
        kept = stage(spark, kept, small_dir)
