"""Sources far too small for their target weight."""

from mixspark.llm.mixing import flattened_weights, mix_sources, source_sizes


def test_mixing_with_a_tiny_source(spark):
    # Short documents beside megabytes: their weight asks for hundreds of copies.
    large = spark.range(4000).selectExpr("id as doc_id", "repeat('x', 1000) as text", "if(id % 4 = 0, 'b', 'a') as source")
    docs = large.union(spark.createDataFrame([(-1, "x", "misspelt"), (-2, None, None)], "doc_id long, text string, source string"))
    mixed = mix_sources(docs, flattened_weights(source_sizes(docs)))
    count = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    rate = 4_000_002 / (3_000_000**0.7 + 1_000_000**0.7 + 2)
    assert abs(count["misspelt"] - rate) < 6 * rate**0.5 and abs(count[None] - rate) < 6 * rate**0.5
    assert abs(count["a"] + count["b"] - 4000) < 250
    assert abs(count["a"] / count["b"] - 3**0.7) < 0.25
    # A source of one byte reaches a hundredth of the whole mix.
    targets = spark.createDataFrame([("a", 50.0), ("b", 49.0), ("misspelt", 1.0)], "source string, weight double")
    count = {r.source: r["count"] for r in mix_sources(docs, targets).groupBy("source").count().collect()}
    assert abs(count["a"] - 2000) < 250 and abs(count["b"] - 1960) < 250 and abs(count["misspelt"] - 40_000) < 1200


def test_columns_with_any_name_stay(spark):
    docs = spark.createDataFrame([(i, "some text", "s", i, "r", 0.5, 7, 8) for i in range(50)], "doc_id long, text string, source string, _rate long, row string, mean double, count int, place int")
    mixed = mix_sources(docs, flattened_weights(source_sizes(docs)))
    assert mixed.columns == [*docs.columns, "copy"]
    rows = mixed.collect()
    assert len(rows) > 20 and all(r._rate == r.doc_id and r.row == "r" and r["count"] == 7 for r in rows)
