"""Short benchmark items, and every way to change words that still counts as a leak."""

from itertools import combinations

from mixspark.llm.decontaminate import drop_leaked, find_leaks, finds_all, masks_for


def test_every_accepted_change_is_found(spark):
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in (1, 2, 4, 5, 7, 9, 10, 15)}
    data = []
    for n, item in items.items():
        for gone in combinations(range(n), n // 5):
            data.append((n, " ".join("other" if i in gone else w for i, w in enumerate(item))))
    texts = [(i, n, text if i % 2 else f"before {text} after") for i, (n, text) in enumerate(data)]
    docs = spark.createDataFrame([(i, text) for i, _, text in texts], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_token) for r in find_leaks(docs, benchmark).collect()}
    assert found == {(i, n, 1 - i % 2) for i, n, _ in texts}


def test_masks_leave_no_gap():
    for width in range(1, 21):
        assert finds_all(masks_for(width, 0.8), width, width // 5)
    assert not finds_all(((0, 1, 3, 4, 6, 7), (0, 2, 3, 5, 7, 8)), 20, 4)
    assert masks_for(40, 0.5)


def test_common_words_drop_nothing(spark):
    passage = "one two three four five six seven eight nine"
    docs = spark.createDataFrame([(1, "The river runs", 5), (2, f"The {passage} end", 5), (3, "one two three", 5)], "doc_id long, text string, row_key long")
    benchmark = spark.createDataFrame([(1, "The"), (2, "one two three"), (3, passage)], "item_id long, text string")
    assert {r.doc_id for r in find_leaks(docs, benchmark).collect()} == {1, 2, 3}
    assert sorted(r.doc_id for r in drop_leaked(docs, benchmark).collect()) == [1, 3]
    assert drop_leaked(docs, benchmark, min_words=1).count() == 0
