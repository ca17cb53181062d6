"""Long benchmark items, against a comparison word by word at every alignment."""

import random

from mixspark.llm.decontaminate import find_leaks


def plain_leaks(text, item, span=20, share=0.8):
    """``(first_token, n_same)`` of every alignment with a passage that counts."""
    found = set()
    for start in range(-len(item) + 1, len(text)):
        same = [0 <= start + i < len(text) and text[start + i] == word for i, word in enumerate(item)]
        most = max(sum(same[i : i + span]) for i in range(max(1, len(item) - span + 1)))
        if most >= share * min(span, len(item)):
            found.add((start, most))
    return found


def test_parts_of_long_items_equal_a_plain_comparison(spark):
    rng = random.Random(4)
    items = {n: [f"w{rng.randrange(400)}" for _ in range(n)] for n in (12, 20, 21, 60, 130)}
    texts = []
    for n, item in items.items():
        for keep in (0.7, 0.8, 0.9, 1.0):
            start = rng.randrange(n // 2)
            part = [w if rng.random() < keep else "other" for w in item[start : start + rng.randrange(10, 60)]]
            texts.append(["x"] * rng.randrange(3) + part + ["y"] * rng.randrange(3))
        texts.append(item[: n // 2] + ["z"] + item[n // 2 :] + item)  # two alignments, and the whole item again
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    want = {(i, n, *leak) for i, text in enumerate(texts) for n, item in items.items() for leak in plain_leaks(text, item)}
    got = [(r.doc_id, r.item_id, r.first_token, r.n_same) for r in find_leaks(docs, benchmark).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 15


def test_item_of_fifty_thousand_words(spark):
    item = [f"w{i}" for i in range(50_000)]
    docs = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item[30_000:30_040])), (3, "w1 w3 w5")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {(r.doc_id, r.first_token, r.n_same, r.n_item) for r in find_leaks(docs, benchmark).collect()}
    assert found == {(1, 0, 20, 50_000), (2, -30_000, 20, 50_000)}
