"""Hand-worked cases of the jobs that combine or inspect whole sources. All rows are made up for the tests."""

import json

from pyspark.sql import functions as F

from candlelake import loads
from candlelake.functions.jsonparse import json_object
from candlelake.operators.landing import payload_fields
from candlelake.schemas import BRONZE_SCHEMA, RAW_LINES_SCHEMA


def test_only_one_whole_object_is_json(spark):
    texts = {'{"a":1}': True, ' {"a":{"b":[1]}} ': True, '{"a":1': False, '{"a":1} x': False, '{"a":1}]': False, '{"a":1},{"b":2}': False,
             '{"a":1,"a":2}': False, '{"a":1,"A":2}': True, "[1]": False, "": False, "3": False, '{"a":1}],"b"': False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", json_object("t").isNotNull().alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == texts


def test_payload_fields_by_pointer_and_type(spark):
    payloads = [{"E": 1, "k": {"t": "5", "a/b": None}}, {"E": "1", "k": {"deep": {"~": [1, {"no": 1}]}}}, {"k": 2.5}]
    lines = [json.dumps({"ingestion_time": f"2026-03-02T00:00:0{i}+00:00", "payload": p}) for i, p in enumerate(payloads)]
    raw = spark.createDataFrame([(x, "f", "S", "2026-03-02", "00") for x in [*lines, "{broken", '{"payload":3}']], RAW_LINES_SCHEMA)
    got = {(r.path, r.type): (r.rows, r.in_bronze) for r in payload_fields(raw).collect()}
    assert got == {
        ("/E", "number"): (1, True), ("/E", "string"): (1, True), ("/k", "object"): (2, False), ("/k", "number"): (1, False), ("/k/t", "string"): (1, True),
        ("/k/a~1b", "null"): (1, False), ("/k/deep", "object"): (1, False), ("/k/deep/~0", "array"): (1, False),
    }


def _candles(spark, closes):
    """One-minute candles of symbols by start hour and closing price."""
    base = {f.name: None for f in BRONZE_SCHEMA.fields}
    rows = [tuple({**base, "symbol": s, "interval": "1m", "kline_start_time_ms": h * 3_600_000, "trade_count": 1}.values()) for s, h, _ in closes]
    prices = F.create_map(*(F.lit(x) for s, h, c in closes for x in (f"{s}{h * 3_600_000}", str(c))))
    price = F.get(F.array(prices), 0)[F.concat("symbol", F.col("kline_start_time_ms").cast("string"))].cast("decimal(20,8)")
    return spark.createDataFrame(rows, BRONZE_SCHEMA).withColumns({c: price for c in ("open_price", "high_price", "low_price", "close_price")})


def test_trusted_bars_hold_only_good_candles(spark, data_root):
    tables = f"{data_root}/sf0.001"
    bars = loads.trusted_gold_bars(spark, tables).collect()
    assert all(0 < b.completeness <= 1 and 0 <= b.supplied_candles <= b.candle_count and b.low <= b.open <= b.high for b in bars)
    assert sum(b.supplied_candles for b in bars) > 0
    plain = loads.gold_rollup(spark, tables).filter("width = '1d'").agg(F.sum("candle_count")).first()[0]
    assert sum(b.candle_count for b in bars if b.width == "1d") > 0.9 * plain > 0
