"""Exact top-k search against all products. All vectors are made up for the tests."""

import numpy as np

from candlelake.llm import threshold_search

SCHEMA = "vec_id long, embedding array<float>, id string, vector int, size int"


def _rows():
    """Random, copied, one-sided, tied, zero and unusable vectors, and some of another length."""
    rng = np.random.default_rng(2)
    vectors = [*rng.normal(0, 0.2, (150, 6)), *[[0.5, 0, 0, 0, 0, 0.25]] * 60, *np.eye(6), [0.0] * 6, [-0.001] * 6, [3000.0, -4000.0, 0, 0, 0, 0]]
    odd = [None, [], [None] * 6, [float("nan")] + [0.0] * 5, [float("inf")] + [0.0] * 5, [1e30] * 6, [1.0, 2.0], [0.5, -2.0]]
    return [(3 * i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], "x", 1, 2) for i, v in enumerate([*vectors, *odd])]


def test_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(threshold_search, "SHARD_VECTORS", 40)
    monkeypatch.setattr(threshold_search, "SHARD_QUERIES", 30)
    monkeypatch.setattr(threshold_search, "FIRST_DEPTH", 2)
    rows = _rows()
    frame = spark.createDataFrame([*rows, rows[0], (None, [1.0] * 6, "", 0, 0)], SCHEMA)
    got = threshold_search.largest_products(frame, frame.filter("vec_id % 2 = 0"), 7).orderBy("query_id", "rank").collect()
    whole = {i: np.floor(np.array(v, float) * 256).astype(int).tolist() for i, v, *_ in rows if v and None not in v and np.abs(v).max() < 1e6}
    want = []
    for query in sorted(i for i in whole if i % 2 == 0):
        others = [(-sum(a * b for a, b in zip(whole[query], v, strict=True)), i) for i, v in whole.items() if i != query and len(v) == len(whole[query])]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(others)[:7], 1)]
    assert [tuple(r) for r in got] == want


def test_reading_stops_when_no_unmet_vector_can_win():
    vectors = np.array([[100 - i, 100 - i] for i in range(100)], float)
    read = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, np.ndarray):
                read.extend(key.tolist())
            return super().__getitem__(key)

    best, scores = threshold_search.top_products(vectors.view(Watched), np.arange(100), 0, np.array([1.0, 2.0]), 3, np.argsort(vectors, axis=0))
    assert best.tolist() == [1, 2, 3] and scores.tolist() == [297, 294, 291]
    assert len(set(read)) < 40


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, [1.0], "", 0, 0)], SCHEMA)
    assert threshold_search.largest_products(none, none).count() == 0
    assert threshold_search.largest_products(some, none).count() == 0
    assert threshold_search.largest_products(some, some).count() == 0
