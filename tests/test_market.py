"""Index, range forecasts, fetch plans and hourly cycles. All bars and candles are made up for the tests."""

import json
import math
import random
from collections import Counter
from candlelake.operators.market import market_index, range_forecasts
from candlelake.operators.series import missing_fetches

HOUR, MINUTE = 3_600_000, 60_000


def test_index_chains_weighted_returns(spark):
    bars = [
        ("AUSDK", 0, 10.0, 3.0), ("AUSDK", HOUR, 11.0, 1.0), ("AUSDK", 2 * HOUR, 11.0, 0.0), ("AUSDK", 3 * HOUR, 99.0, 5.0),
        ("BUSDK", 0, 20.0, 1.0), ("BUSDK", HOUR, 10.0, 1.0), ("BUSDK", 2 * HOUR, 20.0, 1.0), ("CUSDK", HOUR, 5.0, 1.0), ("Ausdk", 0, 1.0, 1.0), ("Ausdk", HOUR, 2.0, 1.0),
    ]
    rows = market_index(spark.createDataFrame(bars, "symbol string, bucket_start_ms long, close double, quote_volume double")).orderBy("hour_start_ms").collect()
    # Hour 1: (3 * 10 % - 1 * 50 %) / 4. Hour 2: (0 % + 100 %) / 2. Hour 3: B has ended, and A had no volume before.
    assert [(r.quote, r.hour_start_ms, r.members) for r in rows] == [("USDK", HOUR, 2), ("USDK", 2 * HOUR, 2)]
    assert [round(r.index_value, 9) for r in rows] == [950.0, 1425.0]


def test_forecasts_beat_the_last_range_and_never_look_ahead(spark):
    rng = random.Random(4)
    bars = [(f"S{s}", h * HOUR, 100.0, 100.0 * math.exp((s + 1) * rng.expovariate(200))) for s in range(8) for h in range(240) if rng.random() > 0.05]
    schema = "symbol string, bucket_start_ms long, low double, high double"
    found = {(r.symbol, r.hour_start_ms): r for r in range_forecasts(spark.createDataFrame(bars, schema)).collect()}
    have = {(s, h) for s, h, _, _ in bars}
    assert set(found) == {(s, h) for s, h in have if h >= 160 * HOUR and (s, h - HOUR) in have}
    assert sum(abs(r.forecast - r.actual) for r in found.values()) < 0.9 * sum(abs(r.previous - r.actual) for r in found.values())
    cut = 200 * HOUR
    changed = [(s, h, low, high * 3 if h >= cut else high) for s, h, low, high in bars]
    again = {(r.symbol, r.hour_start_ms): r for r in range_forecasts(spark.createDataFrame(changed, schema)).collect()}
    assert all(math.isclose(again[k].forecast, r.forecast) for k, r in found.items() if k[1] <= cut)


def test_forecast_without_history_is_the_last_range(spark):
    schema = "symbol string, bucket_start_ms long, low double, high double"
    row = range_forecasts(spark.createDataFrame([("A", 0, 1.0, 2.0), ("A", HOUR, 1.0, 3.0), ("A", 2 * HOUR, 0.0, 3.0)], schema)).collect()
    assert [(r.hour_start_ms, r.forecast) for r in row] == [(HOUR, math.log(2))]
    assert range_forecasts(spark.createDataFrame([], schema)).count() == 0


def test_fetches_complete_every_symbol(spark):
    rng = random.Random(3)
    last = 4000 * MINUTE
    present = {(s, m * MINUTE) for s in ("A", "B") for m in range(500, 3900) if rng.random() > 0.02} | {("C", last)} | {("D", last + 5 * MINUTE)}
    present -= {("A", m * MINUTE) for m in range(1000, 3300)}
    schema = "symbol string, interval string, kline_start_time_ms long"
    plan = missing_fetches(spark.createDataFrame([(s, "1m", ms) for s, ms in present], schema), 0, last).collect()
    planned = Counter((r.symbol, ms) for r in plan for ms in range(r.start_ms, r.end_ms + 1, MINUTE))
    assert planned == Counter((s, ms) for s in "ABCD" for ms in range(0, last + 1, MINUTE) if (s, ms) not in present)
    assert all(r.candles == (r.end_ms - r.start_ms) // MINUTE + 1 <= 1000 for r in plan)
    assert {r.place for r in plan if r.symbol == "C"} == {"leading"} and {r.place for r in plan if r.symbol == "B"} == {"leading", "interior", "trailing"}
    done = spark.createDataFrame([(s, "1m", ms) for s, ms in present | set(planned)], schema)
    assert missing_fetches(done, 0, last).count() == 0


def _landed(spark, updates):
    """Made-up landed lines of (hour, minute of the candle, event time, close, closed)."""
    def line(minute, event, close, closed):
        kline = {"t": minute * MINUTE, "T": minute * MINUTE + MINUTE - 1, "i": "1m", "c": close, "x": closed}
        return json.dumps({"ingestion_time": "1970-01-01T00:00:00+00:00", "stream": "ausdk@kline_1m", "payload": {"e": "kline", "E": event, "s": "AUSDK", "k": kline}})

    rows = [("not json" if u[1] is None else line(*u[1:]), f"f{i}", "AUSDK", "1970-01-01", u[0]) for i, u in enumerate(updates)]
    return spark.createDataFrame(rows, "value string, file_name string, symbol string, date string, hour string")
