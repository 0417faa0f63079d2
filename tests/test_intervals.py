"""Joins on time against brute force, also where one key holds most rows. All rows are made up for the tests."""

import random

from candlelake.operators.intervals import join_as_of, join_overlapping


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["hot"] * 8 + ["a", "b", None]), rng.choice([None, *range(0, 5000, 7)])) for i in range(600)]
    facts = [(rng.choice(["hot"] * 8 + ["a", None]), rng.choice([None, *range(0, 5000, 3)]), (rng.randint(0, 900), rng.choice([None, 1, 2]))) for _ in range(400)]
    got = join_as_of(
        spark.createDataFrame(rows, "id long, key string, at long"), spark.createDataFrame(facts, "key string, at long, value struct<start: long, price: long>"), ["key"], "at", "value", 500
    ).collect()

    def known(key, at):
        found = [v for k, t, v in facts if k is not None and k == key and t is not None and at is not None and t <= at]
        return max(found, key=lambda v: (v[0], v[1] is not None, v[1] or 0), default=None)

    assert {r.id: r.value and tuple(r.value) for r in got} == {i: known(key, at) for i, key, at in rows} and len(got) == len(rows)


def test_overlap_join_gives_each_pair_once(spark):
    rng = random.Random(2)

    def spans(n):
        return [(i, rng.choice(["hot", "hot", "a", None]), start := rng.randint(-3000, 3000), start + rng.choice([0, 1, 10, 150, 4000])) for i in range(n)]

    left, right = spans(150), spans(150)
    got = join_overlapping(
        spark.createDataFrame(left, "l long, key string, a long, b long"), spark.createDataFrame(right, "r long, key string, c long, d long"), ["key"], ("a", "b"), ("c", "d"), 100
    ).select("l", "r").collect()
    want = [(i, j) for i, k, a, b in left for j, m, c, d in right if k is not None and k == m and a < b and c < d and max(a, c) < min(b, d)]
    assert sorted(map(tuple, got)) == sorted(want)
