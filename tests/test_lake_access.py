"""SQL table functions prune partitions; stored summaries answer ranges within their stated error."""

from math import ceil

from candlelake import loads
from candlelake.functions.timeutil import epoch_ms
from candlelake.operators.flatten import bronze_rows
from candlelake.operators.landing import flatten_landed
from candlelake.sources.tables import read_raw_lines


def test_limits_select_and_prune(spark, data_root):
    everything = loads.sql_lake_access(spark, f"{data_root}/sf0.01").collect()
    for name, kind, start in (("candles", "candle", "kline_start_time_ms"), ("gaps", "gap", "gap_start_ms"), ("bars", "bar", "bucket_start_ms")):
        some = spark.sql(f"SELECT * FROM {name}('ORBUSDK', TIMESTAMP '2026-03-02 02:10:00Z', TIMESTAMP '2026-03-02 04:00:00Z')")
        want = [r.start_ms for r in everything if (r.kind, r.symbol) == (kind, "ORBUSDK") and 1_772_417_400_000 <= r.start_ms < 1_772_424_000_000]
        assert sorted(r[start] for r in some.collect()) == sorted(want)
        plan = some._jdf.queryExecution().executedPlan().toString()
        filters = plan[plan.index("PartitionFilters") :].split("PushedFilters")[0]
        assert "ORBUSDK" in filters and "2026-03-02" in filters
    assert {r.kind for r in everything} == {"candle", "gap", "bar"}


def test_stored_summaries_are_within_one_percent_of_rank(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = bronze_rows(flatten_landed(read_raw_lines(spark, tables))).dropna(subset=["symbol", "interval", "kline_start_time_ms", "event_time_ms", "ingestion_time"])
    rows = rows.select("symbol", "date", "kline_start_time_ms", (epoch_ms("ingestion_time") - rows.event_time_ms).alias("delay")).collect()
    got = loads.stored_latency_summaries(spark, tables).collect()
    assert {(r.symbol, r.date) for r in got} == {key for r in rows for key in ((r.symbol, r.date), (r.symbol, None), (None, r.date), (None, None))}
    for r in got:
        group = [x for x in rows if r.symbol in (None, x.symbol) and r.date in (None, x.date)]
        delays = sorted(x.delay for x in group)
        assert r.n == len(delays)
        for p, value in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            first, last = delays.index(value) + 1, len(delays) - delays[::-1].index(value)
            assert first - 0.01 * r.n <= ceil(p * r.n) <= last + 0.01 * r.n
        candles = len({(x.symbol, x.kline_start_time_ms) for x in group})
        assert abs(r.approx_candles - candles) <= 0.05 * candles
