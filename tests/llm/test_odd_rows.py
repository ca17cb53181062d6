"""Rows that once ended a job or lost data: long hosts, copies, clashing names and repeated ids."""

import datetime as dt

import pytest

from mixspark.llm.language_id import training_sample
from mixspark.llm.substring_dedup import remove_repeats
from mixspark.llm.url_filter import judge_urls
from mixspark.llm.warc_revisits import resolve_revisits


def test_very_long_hosts(spark):
    rules = spark.createDataFrame([("org/", "allow"), ("x.org/a", "block")], "rule string, action string")
    labels = "a." * 100_000
    urls = {f"http://{labels}x.org/a": "x.org/a", f"http://{labels}org/a": "org/", f"http://{labels}net/": None, f"http://{'a' * 50_000}x.org/a": "org/", "http://x.org/a": "x.org/a", "http://xx.org/a": "org/"}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.rule for r in judge_urls(pages, rules).collect()} == urls


def test_sample_of_a_language_with_many_copies(spark):
    copies = spark.range(20_000).selectExpr("'the same text' as text", "'en' as lang")
    others = spark.range(5_000).selectExpr("concat('texte ', id) as text", "'fr' as lang")
    long = spark.createDataFrame([(c * 3000, "de") for c in "abcdef"], "text string, lang string")
    sample = training_sample(copies.union(others).union(long), 100, bytes_per_language=7000)
    count = {lang: sum(of == lang for _, of in sample) for lang in ("en", "fr", "de")}
    assert count["en"] == 1 and 50 < count["fr"] < 160 and count["de"] == 2
    assert len(set(sample)) == len(sample)


def test_repeats_beside_columns_of_any_name(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [(1, f"one {passage}", "k", 5, 6, 7), (2, f"{passage} two", "l", 5, 6, 7), (3, "three", "m", 5, 6, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key string, repeated_at long, _text_key long, window long")
    got = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert {i: r.kept_text for i, r in got.items()} == {1: "one", 2: "two", 3: "three"}
    assert [tuple(got[i])[2:6] for i in (1, 2, 3)] == [r[2:] for r in rows]


def test_repeated_records_and_header_spellings(spark):
    at = lambda minute: dt.datetime(2024, 5, 1, 10, minute)
    # Header values are made up for this test.
    response = ("a", "response", "http://x.org/", at(1), {"Set-Cookie": "1", "set-cookie": "2", "ETag": "e"}, "body")
    older = ("a", "response", "http://x.org/", at(0), {}, "older")
    revisit = ("r", "revisit", "http://x.org/", at(5), {"ETAG": "e", "etag": "d"}, None)
    df = spark.createDataFrame([response] * 4 + [older] + [revisit] * 4, "record_id string, type string, url string, captured_at timestamp, headers map<string,string>, body string")
    (row,) = resolve_revisits(df).collect()
    assert (row.record_id, row.status, row.response_id, row.body) == ("r", "resolved", "a", "body")
    assert row.headers == {"set-cookie": "2", "etag": "e"}


@pytest.mark.parametrize("headers", [None, {}])
def test_records_without_headers(spark, headers):
    rows = [("a", "response", "http://x.org/", dt.datetime(2024, 1, 1), headers, "b"), ("r", "revisit", "http://x.org/", dt.datetime(2024, 1, 2), headers, None)]
    df = spark.createDataFrame(rows, "record_id string, type string, url string, captured_at timestamp, headers map<string,string>, body string")
    assert [(r.status, r.headers) for r in resolve_revisits(df).collect()] == [("resolved", {})]
