"""Embeddings of several lengths, and recall over many lists."""

import numpy as np

from mixspark.llm.embedding_dedup import link_embeddings


def test_links_within_every_length(spark):
    vectors = [[1.0, 2.0], [2.0, 4.0], [1.0, 2.1], [1.0, 0.0, 0.0, 0.0], [1.0, 0.01, 0.0, 0.0], [0.0, 1.0, 0.0, 0.0], [3.0], []]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_embeddings(df).collect()}
    assert got == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (0, 6), 7: (0, 7)}


def test_planted_links_are_found_over_many_lists(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(40, 64))
    base = centres[rng.integers(40, size=3000)] + 0.8 * rng.normal(size=(3000, 64))
    near = base[:1000] + 0.28 * np.abs(base[:1000]).mean() * rng.normal(size=(1000, 64))
    vectors = np.concatenate([base, near])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = np.zeros(len(vectors), dtype=int)
    for r in link_embeddings(df, list_size=50).collect():
        got[r.vec_id] = r.n_links
    assert want.sum() > 1000
    assert (got <= want).all() and got.sum() >= 0.98 * want.sum()
