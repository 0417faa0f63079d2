"""Approximate reports stay within their stated error against exact brute force."""

import math

from pyspark.sql import functions as F

from candlelake import reports


def exact_rank_ok(values, got, p, tolerance):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= max(tolerance * n, 0) for r in ranks)


def test_latency_quantiles_within_rank_error(spark, data_root):
    tables = f"{data_root}/sf0.001"
    out = reports.landing_latency_quantiles(spark, tables).collect()
    flat = reports.bronze_flatten(spark, tables).where(F.col("symbol").isNotNull() & F.col("event_time_ms").isNotNull() & F.col("ingestion_time").isNotNull())
    delays = {}
    for r in flat.select("symbol", "date", "hour", (F.unix_millis("ingestion_time") - F.col("event_time_ms")).alias("d")).collect():
        delays.setdefault((r.symbol, r.date, r.hour), []).append(r.d)
    assert len(out) == len(delays)
    for r in out:
        vals = delays[(r.symbol, r.date, r.hour)]
        assert r.n == len(vals)
        for p, got in [(0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)]:
            assert exact_rank_ok(vals, got, p, 0.01)


def test_distinct_estimates_within_five_percent(spark, data_root):
    from candlelake.operators.landing import flatten_landed
    from candlelake.sources.tables import read_raw_lines

    tables = f"{data_root}/sf0.01"
    out = {(r.date, r.hour): r for r in reports.approx_distinct_per_landing_hour(spark, tables).collect()}
    flat = flatten_landed(read_raw_lines(spark, tables))
    key_ok = F.col("symbol").isNotNull() & F.col("interval").isNotNull() & F.col("kline_start_time_ms").isNotNull()
    exact = flat.groupBy("landing_date", "landing_hour").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("symbol").alias("symbols"),
        F.count_distinct(F.when(key_ok, F.struct("symbol", "interval", "kline_start_time_ms"))).alias("candles"),
    ).collect()
    assert len(exact) == len(out)
    for e in exact:
        r = out[(e.landing_date, e.landing_hour)]
        assert r.lines == e.lines
        assert abs(r.approx_symbols - e.symbols) <= 0.05 * e.symbols
        assert abs(r.approx_candles - e.candles) <= 0.05 * e.candles


def test_heavy_symbols_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    out = reports.heavy_update_symbols(spark, tables).collect()
    from candlelake.operators.landing import flatten_landed
    from candlelake.sources.tables import read_raw_lines

    flat = flatten_landed(read_raw_lines(spark, tables)).where((F.col("line_status") != "invalid_json") & F.col("symbol").isNotNull())
    counts = {}
    for r in flat.groupBy("landing_date", "symbol").count().collect():
        counts.setdefault(r.landing_date, {})[r.symbol] = r["count"]
    got = {(r.date, r.symbol): r.approx_updates for r in out}
    for date, per in counts.items():
        total = sum(per.values())
        for s, c in per.items():
            if c >= 0.05 * total:
                assert abs(got[(date, s)] - c) <= 0.005 * total
            if c < 0.045 * total:
                assert (date, s) not in got


def test_close_quantiles_within_rank_error(spark, data_root):
    from candlelake.operators.silver import silver_candles
    from candlelake.sources.tables import read_table

    tables = f"{data_root}/sf0.001"
    out = reports.approx_close_quantiles(spark, tables).collect()
    silver = silver_candles(read_table(spark, tables, "bronze_klines")).where(F.col("close_price").isNotNull())
    closes = {}
    for r in silver.select("symbol", F.date_format(F.timestamp_millis("kline_start_time_ms"), "yyyy-MM-dd").alias("d"), "close_price").collect():
        closes.setdefault((r.symbol, r.d), []).append(r.close_price)
    assert len(out) == len(closes)
    for r in out:
        vals = closes[(r.symbol, r.date)]
        assert r.n == len(vals)
        for p, got in [(0.05, r.p05), (0.5, r.p50), (0.95, r.p95)]:
            assert exact_rank_ok(vals, got, p, 0.01)
