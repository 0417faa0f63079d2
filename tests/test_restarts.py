"""Stored tables survive restarts, dirty numbers do not stop loads, long ranges plan fast. All rows are made up."""

import json
from datetime import datetime, timezone

import pytest

from candlelake.operators.flatten import flatten_lines
from candlelake.schemas import FEED_SCHEMA

DRAIN = {"availableNow": True}
START_MS = 1_772_445_600_000


def _message(minute, start=None, event=None, trades=3):
    t = START_MS + 60_000 * minute if start is None else start
    kline = {"t": t, "T": t + 59_999, "s": "ORBUSDK", "i": "1m", "o": "1", "h": "2", "l": "1", "c": "2", "v": "5", "q": "9", "n": trades, "x": True, "V": "1", "Q": "2", "f": 1, "L": 3}
    return json.dumps({"e": "kline", "E": event or t + 59_999, "s": "ORBUSDK", "k": kline})


def _feed(spark, folder, seconds):
    at = [datetime.fromtimestamp(START_MS / 1000 + s, tz=timezone.utc) for s in seconds]
    rows = [("c" * 32, "orbusdk@kline_1m", t, _message(s // 60)) for s, t in zip(seconds, at, strict=True)]
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _line(message):
    return f'{{"ingestion_time":"2026-03-02T10:00:01+00:00","source_system":"test","stream":"s","payload":{message}}}'


def test_any_number_leaves_the_load_running(spark):
    lines = [
        _message(0), _message(0, event=1_772_445_600_000_000_000), _message(0, start=9_000_000_000_000_000_000),
        _message(0, trades=5.0), _message(0, trades="5.0"), _message(0, trades=1.5), _message(0).replace('"n": 3', '"n": 1e1'),
    ]
    flat = flatten_lines(spark.createDataFrame([(i, _line(m)) for i, m in enumerate(lines)], "i int, value string"), "value", {"i": "i"})
    rows = {r.i: r for r in flat.select("i", "event_time", "event_time_ms", "date", "hour", "trade_count").collect()}
    assert len(rows) == len(lines)
    assert rows[1].event_time is None and rows[1].event_time_ms == 1_772_445_600_000_000_000
    assert rows[2].date is None and rows[2].hour is None and rows[0].date == "2026-03-02"
    assert [rows[i].trade_count for i in (3, 4, 5, 6)] == [5, 5, None, 10]


def _landed(spark, rows):
    return spark.createDataFrame([(v, "part-1.jsonl", "ORBUSDK", "2026-03-02", h) for v, h in rows], "value string, file_name string, symbol string, date string, hour string")
