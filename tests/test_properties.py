"""Properties that hold whatever the data: row counts, idempotence, conservation, coverage."""

from pyspark.sql import functions as F

from candlelake import reports
from candlelake.operators import series, silver
from candlelake.operators.flatten import LINE_STATUS
from candlelake.operators.landing import flatten_landed
from candlelake.schemas import BRONZE_COLUMNS
from candlelake.sources.tables import read_raw_lines, read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_flatten_keeps_every_line(spark, data_root):
    tables = f"{data_root}/odd"
    raw = read_raw_lines(spark, tables)
    flat = flatten_landed(raw)
    assert flat.count() == raw.count()
    assert reports.bronze_flatten(spark, tables).count() == flat.where(F.col(LINE_STATUS) != "invalid_json").count()


def test_reductions_are_idempotent(spark, data_root):
    bronze = read_table(spark, f"{data_root}/odd", "bronze_klines")
    once = silver.silver_candles(bronze)
    assert rows(silver.silver_candles(once).select(*BRONZE_COLUMNS)) == rows(once.select(*BRONZE_COLUMNS))
    final = silver.final_candles(bronze)
    assert rows(silver.final_candles(final).select(*BRONZE_COLUMNS)) == rows(final.select(*BRONZE_COLUMNS))


def test_present_and_missing_fill_each_span(spark, data_root):
    s = silver.silver_candles(read_table(spark, f"{data_root}/odd", "bronze_klines"))
    starts = series.minute_starts(s).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("present"), ((F.max("kline_start_time_ms") - F.min("kline_start_time_ms")) / 60000 + 1).cast("long").alias("span")
    )
    missing = series.candle_gaps(s).groupBy("symbol").agg(F.sum("missing_candles").alias("missing"))
    for r in starts.join(missing, "symbol", "left").fillna(0, ["missing"]).collect():
        assert r.present + r.missing == r.span
    filled = series.flat_fill(s).groupBy("symbol").count()
    assert {r.symbol: r["count"] for r in filled.collect()} == {r.symbol: r.span for r in starts.collect()}


def test_backfill_never_changes_silver(spark, data_root):
    tables = f"{data_root}/odd"
    s = silver.silver_candles(read_table(spark, tables, "bronze_klines"))
    merged = silver.backfill(s, read_table(spark, tables, "supplied_klines"))
    assert rows(merged.where(F.col("origin") == "silver").select(*BRONZE_COLUMNS)) == rows(s.select(*BRONZE_COLUMNS))
    again = silver.backfill(merged.where(F.col("origin") == "silver").drop("origin").unionByName(
        merged.where(F.col("origin") == "supplied").drop("origin")), read_table(spark, tables, "supplied_klines"))
    assert again.count() == merged.count()
