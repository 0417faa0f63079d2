"""Bucketed sequence helpers against brute force, with buckets small enough to force stitching."""

import random

import pandas as pd


def made_up_series(n=400, seed=7):
    rnd = random.Random(seed)
    rows = set()
    while len(rows) < n:
        rows.add((rnd.choice(["A", "B", "C"]), rnd.randrange(0, 10_000)))
    return [(k, t, rnd.choice([None, rnd.randrange(-50, 50)])) for k, t in sorted(rows)]


def test_gaps_at_the_edges_of_a_range(spark):
    """Minutes 2, 3 and 6 of one symbol exist, and another one has none in the range."""
    from candlelake.operators.series import candle_gaps

    minute = 60_000
    candles = spark.createDataFrame([(s, "1m", m * minute) for s, m in [("A", 2), ("A", 3), ("A", 6), ("A", 50), ("B", 50)]], "symbol string, interval string, kline_start_time_ms long")
    found = sorted((r.symbol, r.gap_start_ms // minute, r.gap_end_ms // minute, r.missing_candles) for r in candle_gaps(candles, (1, 9 * minute + 1)).collect())
    assert found == [("A", 1, 1, 1), ("A", 4, 5, 2), ("A", 7, 9, 3), ("B", 1, 9, 9)]
    assert sorted(r.missing_candles for r in candle_gaps(candles).collect()) == [2, 43]
