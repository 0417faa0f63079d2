"""Receive delays kept as small mergeable summaries, so that any range is answered without the raw lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.functions.timeutil import epoch_ms

#: Size of the quantile sketches (ranks within about 0.3 %), and registers of the distinct-count sketches as a power of two (about 1 %).
QUANTILE_SIZE, DISTINCT_BITS = 1000, 14
SUMMARY_SCHEMA = "symbol string, hour string, n long, delays binary, candles binary, date string"


def hourly_summaries(updates: DataFrame) -> DataFrame:
    """One row per symbol and UTC hour of the candle: the number of updates, a quantile sketch of their delays in
    milliseconds and a distinct-count sketch of their candles. Map-side combining merges the sketches."""
    rows = updates.dropna(subset=["symbol", "interval", "kline_start_time_ms", "event_time_ms", "ingestion_time"])
    delay = epoch_ms("ingestion_time") - F.col("event_time_ms")
    return rows.groupBy("symbol", "date", "hour").agg(
        F.count("*").alias("n"),
        F.kll_sketch_agg_bigint(delay, QUANTILE_SIZE).alias("delays"),
        F.hll_sketch_agg(F.xxhash64("symbol", "interval", "kline_start_time_ms"), DISTINCT_BITS).alias("candles"),
    )


def summarised_delays(summaries: DataFrame) -> DataFrame:
    """Delays per symbol and date, per symbol, per date and over everything, from stored hourly summaries alone."""
    symbol, date = F.col("symbol"), F.col("date")
    merged = summaries.groupingSets([[symbol, date], [symbol], [date], []], symbol, date).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_bigint("delays").alias("_delays"), F.hll_sketch_estimate(F.hll_union_agg("candles")).alias("approx_candles")
    ).where("n > 0")
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return merged.select("symbol", "date", "n", *[F.kll_sketch_get_quantile_bigint("_delays", F.lit(p)).alias(c) for c, p in quantiles.items()], "approx_candles")
