"""Read-only reports, each a function of (spark, tables_dir) returning a DataFrame.

``tables_dir`` is a folder holding the lake's input tables as
``<name>.parquet``: ``raw_kline_lines`` (landed lines), ``bronze_klines`` (typed
history), ``supplied_klines`` (fetched candles), ``feed_messages`` (live feed),
``run_requests`` (job requests) and ``fx_rates``.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.functions.jsonparse import json_object
from candlelake.functions.timeutil import MS_PER_MINUTE
from candlelake.operators import candles, context, feed, fx, landing, outliers, quality, series, silver, summary
from candlelake.operators.flatten import bronze_rows
from candlelake.plans import requests as req
from candlelake.plans.bronze_load import previous_hour_loads, replay_end_state
from candlelake.schemas import BRONZE_COLUMNS
from candlelake.sources.tables import read_raw_lines, read_table


def _raw(spark, d):
    return read_raw_lines(spark, d)


def _bronze(spark, d):
    return read_table(spark, d, "bronze_klines")


def _silver(spark, d, *columns):
    """The candle key and the given columns of silver."""
    return silver.silver_candles(_bronze(spark, d), list(columns))


def _flat(spark, d):
    """Bronze rows flattened from every landed line (valid lines only), with landing partition."""
    return bronze_rows(landing.flatten_landed(_raw(spark, d)))


# Landed lines -----------------------------------------------------------------

def bronze_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid landed line flattened into the 26 typed bronze columns."""
    return _flat(spark, tables_dir).select(*BRONZE_COLUMNS)


def bronze_reject_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines a bronze load cannot use, with their file, landing partition and reason.

    Reasons, first that applies: invalid_json, no_payload, no_kline, no_start, no_symbol.
    """
    flat = landing.flatten_landed(_raw(spark, tables_dir), with_value=True)
    classed = flat.withColumn("reason", landing.reject_class())
    return classed.where(F.col("reason") != "accepted").select(
        "file_name", F.col("landing_symbol").alias("symbol"), F.col("landing_date").alias("date"),
        F.col("landing_hour").alias("hour"), "reason", "value",
    )


def payload_schema_drift(spark, tables_dir):
    """Every field the landed payloads carry, with its JSON types and when each was seen, to catch changes in the feed."""
    return landing.payload_fields(_raw(spark, tables_dir))


def json_validity(spark, tables_dir):
    """Each landed line with its class: ok, or why it cannot be used (invalid_json, no_payload, no_kline)."""
    return landing.json_validity(_raw(spark, tables_dir))


def raw_envelope_parse(spark, tables_dir):
    """Landed lines as one table: partition values, file, and the envelope's top-level string fields."""
    return landing.envelope_fields(_raw(spark, tables_dir))


def ingestion_time_parse(spark, tables_dir):
    """Receive-time text of each envelope, the exact instant it denotes and its canonical UTC form."""
    return landing.ingestion_times(_raw(spark, tables_dir))


def payload_cast_summary(spark, tables_dir):
    """Per typed payload field: messages carrying it and values failing the lenient cast, to spot feed drift."""
    return landing.payload_cast_summary(_raw(spark, tables_dir))


def raw_landing_audit(spark, tables_dir):
    """Per landed file: partition, line count, valid lines and the span of receive times it holds."""
    return landing.landing_audit(_raw(spark, tables_dir))


def raw_reject_report(spark, tables_dir):
    """Per landing partition: lines accepted into bronze and lines rejected, by reason."""
    return landing.reject_report(_raw(spark, tables_dir))


def unknown_symbol_recovery(spark, tables_dir):
    """Lines filed under UNKNOWN: which symbols they carry and how many per-row derivation recovers."""
    return landing.unknown_symbol_recovery(read_table(spark, tables_dir, "raw_kline_lines"))


def duplicate_line_report(spark, tables_dir):
    """Per symbol and candle day: rows, distinct lines and distinct updates, measuring double landings."""
    return landing.duplicate_lines(_raw(spark, tables_dir))


def candle_update_profile(spark, tables_dir):
    """Per candle key: updates, closed and open updates, first and last receipt and event time."""
    return landing.update_profile(_flat(spark, tables_dir))


def symbol_activity_spans(spark, tables_dir):
    """Per symbol: first and last candle, distinct candles, updates and closed candles in the landed data."""
    return landing.activity_spans(_flat(spark, tables_dir))


def late_landing_report(spark, tables_dir):
    """Per symbol and candle hour: updates landed in a later hour, the rows an hourly overwrite can lose."""
    return landing.late_landings(_raw(spark, tables_dir))


def bronze_rerun_plan(spark, tables_dir, lookahead_hours: int = 1):
    """Candle hours an hourly load with one hour of lookahead leaves incomplete, and the lookahead a rerun needs."""
    return landing.rerun_plan(_raw(spark, tables_dir), lookahead_hours)


def landing_delay_by_hour(spark, tables_dir):
    """Per symbol and candle hour: delay from candle close to receipt of its closed updates."""
    return landing.landing_delays(_raw(spark, tables_dir))


def symbol_partition_drift(spark, tables_dir):
    """Landed lines whose folder symbol differs from their payload symbol, per pair of symbols."""
    return landing.partition_drift(_raw(spark, tables_dir))


def daily_ingestion_report(spark, tables_dir):
    """Per landing date: lines, files, partitions, rejects, UNKNOWN lines, symbols and late lines."""
    return landing.daily_report(_raw(spark, tables_dir))


def approx_distinct_per_landing_hour(spark, tables_dir):
    """Per landing hour: exact lines and HyperLogLog estimates of distinct symbols and candles."""
    return landing.distinct_per_landing_hour(_raw(spark, tables_dir))


def heavy_update_symbols(spark, tables_dir):
    """Per landing date: symbols carrying at least 5% of the landed updates, with their counts."""
    return landing.heavy_symbols(_raw(spark, tables_dir))


def landing_latency_quantiles(spark, tables_dir):
    """Per symbol and candle hour: approximate p50, p95 and p99 of the delay from event to receipt."""
    return landing.latency_quantiles(_raw(spark, tables_dir))


def replica_conflicts(spark, tables_dir):
    """Updates landed more than once whose copies disagree in candle values."""
    return landing.replica_conflicts(_raw(spark, tables_dir))


def feed_silences(spark, tables_dir, threshold_seconds: float = 90.0):
    """Silences over 90 s per stream, from receive times of the landed envelopes."""
    return series.silences(landing.receipts(_raw(spark, tables_dir)), "stream", "ingestion_time", threshold_seconds)


def gap_causes(spark, tables_dir, threshold_seconds: float = 90.0):
    """Runs of missing candles in the landed data with the feed silences that overlap them."""
    flat = _flat(spark, tables_dir)
    return context.gap_causes(flat, feed_silences(spark, tables_dir, threshold_seconds))


def out_of_order_arrivals(spark, tables_dir):
    """Per stream and receive day: updates received after a later-stamped update, and the worst delay."""
    return series.out_of_order(_flat(spark, tables_dir))


def bronze_hourly_summary(spark, tables_dir):
    """Per symbol and candle hour of the landed lines: update count and mean close, sorted."""
    return summary.hourly_summary(_flat(spark, tables_dir))


def candles_as_of(spark, tables_dir, as_of: datetime | None = None):
    """Best update per candle known at ``as_of`` (default: halfway through the receive span, to the minute)."""
    flat = silver.key_present(_flat(spark, tables_dir)).where(F.col("ingestion_time").isNotNull())
    if as_of is None:
        span = flat.agg(F.min(F.unix_micros("ingestion_time")).alias("lo"), F.max(F.unix_micros("ingestion_time")).alias("hi")).first()
        mid = 0 if span["lo"] is None else (span["lo"] + span["hi"]) // 2
        as_of_us = mid - mid % (MS_PER_MINUTE * 1000)
    else:
        as_of_us = int(as_of.astimezone(timezone.utc).timestamp() * 1_000_000)
    return candles.candles_as_of(flat, as_of_us)


# Bronze history -----------------------------------------------------------------

def closed_candles(spark, tables_dir):
    """Bronze updates that mark their candle closed (NULL flags count as open)."""
    return silver.closed_candles(_bronze(spark, tables_dir))


def final_candles(spark, tables_dir):
    """One row per candle key: the closed update if any, otherwise the latest open one."""
    return silver.final_candles(_bronze(spark, tables_dir))


def epoch_ms_timestamps(spark, tables_dir):
    """The three epoch-millisecond columns as whole-second and exact timestamps."""
    return candles.epoch_ms_timestamps(_bronze(spark, tables_dir))


def utc_hour_buckets(spark, tables_dir):
    """Each distinct candle start with its UTC date and hour partition strings and hour start."""
    return landing.utc_hour_buckets(_bronze(spark, tables_dir))


def candle_quality_report(spark, tables_dir):
    """Per quality rule: bronze rows checked and rows failing."""
    return quality.quality_report(_bronze(spark, tables_dir))


def outlier_prices(spark, tables_dir):
    """Ticks whose price lies far from the median of the symbol's last hour."""
    return outliers.outlier_prices(_bronze(spark, tables_dir))


def update_monotonicity_violations(spark, tables_dir):
    """Bronze updates whose running candle values go backwards against the previous update."""
    return candles.monotonicity_violations(_bronze(spark, tables_dir))


def bronze_silver_reconciliation(spark, tables_dir):
    """Per symbol and candle day: bronze rows, distinct candles, candles reaching silver and open-only candles."""
    return candles.reconciliation(_bronze(spark, tables_dir))


def bronze_partition_inventory(spark, tables_dir):
    """Per bronze partition: rows, distinct candles, closed rows and span of starts, to spot damaged hours."""
    return candles.partition_inventory(_bronze(spark, tables_dir))


# Silver -------------------------------------------------------------------------

def silver_gap_report(spark, tables_dir):
    """Every interior run of missing one-minute candles in silver, per symbol and interval."""
    return series.candle_gaps(_silver(spark, tables_dir))


def silver_completeness(spark, tables_dir):
    """Per symbol and UTC day: share of expected one-minute candles present in silver."""
    return series.completeness(_silver(spark, tables_dir))


def flat_fill_candles(spark, tables_dir):
    """Gap-free one-minute series per symbol, missing minutes filled with flat zero-volume candles."""
    return series.flat_fill(_silver(spark, tables_dir, *candles.VALUE_COLUMNS))


def trade_id_continuity(spark, tables_dir):
    """Consecutive silver candles with trades whose trade ids skip or overlap."""
    return series.trade_id_breaks(_silver(spark, tables_dir, "first_trade_id", "last_trade_id"))


def minute_returns(spark, tables_dir):
    """Close-to-close log returns between each silver candle and the candle one minute earlier."""
    return series.minute_returns(_silver(spark, tables_dir, "close_price"))


def rolling_volatility(spark, tables_dir, window_minutes: int = 60):
    """Trailing-window sample volatility of one-minute log returns for every candle with a return."""
    return series.rolling_volatility(minute_returns(spark, tables_dir), window_minutes * MS_PER_MINUTE)


def taker_buy_ratio(spark, tables_dir):
    """Per symbol and candle hour: share of base volume bought by takers in silver."""
    return candles.taker_buy_ratio(_silver(spark, tables_dir, "base_volume", "taker_buy_base_volume"))


def top_symbols_by_quote_volume(spark, tables_dir, k: int = 10):
    """Per UTC day: the k symbols with the greatest silver quote volume."""
    return candles.top_symbols(_silver(spark, tables_dir, "quote_volume"), k)


def intraday_volume_profile(spark, tables_dir):
    """Each symbol's silver quote volume per UTC hour of day and its share of the total."""
    return candles.intraday_profile(_silver(spark, tables_dir, "quote_volume"))


def approx_close_quantiles(spark, tables_dir):
    """Per symbol and UTC day: approximate p05, p50 and p95 of silver close prices."""
    return candles.close_quantiles(_silver(spark, tables_dir, "close_price"))


def backfill_discrepancies(spark, tables_dir):
    """Keys in both silver and the supplied candles, with the values that disagree."""
    return candles.backfill_discrepancies(_silver(spark, tables_dir, *candles.VALUE_COLUMNS), read_table(spark, tables_dir, "supplied_klines"))


# Feed messages ------------------------------------------------------------------

def envelope_wrap(spark, tables_dir, source_system: str = feed.DEFAULT_SOURCE_SYSTEM):
    """Batch form of the landing transform: each valid feed message as one compact envelope line."""
    return feed.wrap(read_table(spark, tables_dir, "feed_messages"), source_system)


def landing_keys(spark, tables_dir):
    """The landing folder of each valid feed message: symbol and the UTC date and hour of its landing time."""
    return feed.landing_keys(read_table(spark, tables_dir, "feed_messages"))


def feed_sessions(spark, tables_dir, gap_seconds: float = 90.0):
    """Activity sessions per stream, separated by more than the gap of silence."""
    msgs = read_table(spark, tables_dir, "feed_messages")
    rows = msgs.select("stream", "recv_time", "conn_id", json_object("message").isNull().alias("invalid"))
    return series.sessions(rows, gap_seconds)


# Job requests -------------------------------------------------------------------

def scheduled_run_plan(spark, tables_dir):
    """Each job request's validation status and the hour range it would process."""
    return req.run_plan(read_table(spark, tables_dir, "run_requests"))


def raw_partition_coverage(spark, tables_dir):
    """Each hour of each valid request, found or missing in the landed data."""
    return req.coverage(read_table(spark, tables_dir, "run_requests"), read_table(spark, tables_dir, "raw_kline_lines"))


def run_overlaps(spark, tables_dir):
    """Pairs of valid requests whose ranges overlap for a shared symbol, the runs that may race."""
    return req.overlaps(read_table(spark, tables_dir, "run_requests"))


def uncovered_candle_hours(spark, tables_dir):
    """Symbol and candle hours with landed updates that no valid request would load."""
    return req.uncovered_hours(read_table(spark, tables_dir, "run_requests"), _flat(spark, tables_dir))


def raw_to_bronze_previous_hour(spark, tables_dir):
    """Rows each scheduled firing's previous-hour load writes, from its firing time."""
    return previous_hour_loads(read_table(spark, tables_dir, "run_requests"), _raw(spark, tables_dir))


def schedule_replay(spark, tables_dir):
    """What each bronze partition holds after all valid requests are applied in firing order."""
    return replay_end_state(read_table(spark, tables_dir, "run_requests"), _raw(spark, tables_dir))


# FX rates -----------------------------------------------------------------------

def fx_rate_summary(spark, tables_dir):
    """Per currency pair: number of rate records and mean rate, sorted by pair."""
    return summary.rate_summary(read_table(spark, tables_dir, "fx_rates"))


def fx_rate_changes(spark, tables_dir):
    """Day-over-day change of each pair's daily mean rate."""
    return fx.rate_changes(read_table(spark, tables_dir, "fx_rates"))


def fx_latest_rates(spark, tables_dir):
    """Latest daily mean rate of each currency pair and its observation count."""
    return fx.latest_rates(read_table(spark, tables_dir, "fx_rates"))
