"""Candle-level reports over bronze and silver: reconciliation, ratios, rankings and quantiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake.functions.timeutil import exact_timestamp, utc_date_of_ms, utc_hour_number_of_ms, utc_hour_of_ms, whole_second_timestamp
from candlelake.operators.silver import best_per_key, is_closed_true, key_present, latest_update_rank, silver_candles
from candlelake.schemas import BRONZE_COLUMNS, CANDLE_KEY, SUM_VOLUME

VALUE_COLUMNS = ["open_price", "high_price", "low_price", "close_price", "base_volume", "quote_volume", "trade_count"]


def epoch_ms_timestamps(bronze: DataFrame) -> DataFrame:
    """The three epoch-millisecond columns as whole-second and exact timestamps."""
    out = []
    for ms, name in [("event_time_ms", "event_time"), ("kline_start_time_ms", "kline_start"), ("kline_close_time_ms", "kline_close")]:
        out += [F.col(ms), whole_second_timestamp(ms).alias(f"{name}_s"), exact_timestamp(ms).alias(f"{name}_exact")]
    return bronze.select(*out)


def reconciliation(bronze: DataFrame) -> DataFrame:
    """Per symbol and candle day: bronze rows, distinct candles, candles reaching silver, open-only candles."""
    per_key = key_present(bronze).groupBy(*CANDLE_KEY).agg(F.count(F.lit(1)).alias("_n"), F.max(is_closed_true()).alias("_closed"))
    return per_key.groupBy("symbol", utc_date_of_ms(F.col("kline_start_time_ms")).alias("date")).agg(
        F.sum("_n").alias("bronze_rows"),
        F.count(F.lit(1)).alias("candle_keys"),
        F.count_if("_closed").alias("silver_rows"),
        F.count_if(~F.col("_closed")).alias("open_only_keys"),
    )


def backfill_discrepancies(silver: DataFrame, supplied: DataFrame) -> DataFrame:
    """Keys present in silver and in the reduced supplied candles, with the values that disagree."""
    reduced = silver_candles(supplied, VALUE_COLUMNS)
    s = silver.select(*CANDLE_KEY, *[F.col(c).alias(f"s_{c}") for c in VALUE_COLUMNS])
    p = reduced.select(*CANDLE_KEY, *[F.col(c).alias(f"p_{c}") for c in VALUE_COLUMNS])
    both = s.join(p, on=CANDLE_KEY)
    differing = F.array_compact(F.array(*[F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"p_{c}")), F.lit(c)) for c in VALUE_COLUMNS]))
    return both.select(*CANDLE_KEY, differing.alias("differing"), (F.col("p_close_price") - F.col("s_close_price")).alias("close_diff"))


def taker_buy_ratio(silver: DataFrame) -> DataFrame:
    """Per symbol and candle hour: summed base and taker-buy base volume and their ratio."""
    start = F.col("kline_start_time_ms")
    sums = silver.groupBy("symbol", utc_date_of_ms(start).alias("date"), utc_hour_of_ms(start).alias("hour")).agg(
        F.sum("base_volume").cast(SUM_VOLUME).alias("base_volume"),
        F.sum("taker_buy_base_volume").cast(SUM_VOLUME).alias("taker_buy_base_volume"),
    )
    ratio = F.when(F.col("base_volume") != 0, F.col("taker_buy_base_volume").cast("double") / F.col("base_volume").cast("double"))
    return sums.withColumn("taker_ratio", ratio)


def top_symbols(silver: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` symbols with the greatest quote volume (ties by symbol)."""
    daily = silver.groupBy(utc_date_of_ms(F.col("kline_start_time_ms")).alias("date"), "symbol").agg(
        F.sum("quote_volume").cast(SUM_VOLUME).alias("quote_volume")
    ).where(F.col("quote_volume").isNotNull() & F.col("symbol").isNotNull())
    ranked = daily.withColumn("rank", F.row_number().over(Window.partitionBy("date").orderBy(F.desc("quote_volume"), F.asc("symbol"))))
    return ranked.where(F.col("rank") <= k).select("date", F.col("rank").cast("int").alias("rank"), "symbol", "quote_volume")


def intraday_profile(silver: DataFrame) -> DataFrame:
    """Each symbol's quote volume per UTC hour of day and its share of the symbol's total."""
    hourly = silver.groupBy("symbol", utc_hour_number_of_ms(F.col("kline_start_time_ms")).alias("hour_of_day")).agg(
        F.sum("quote_volume").cast(SUM_VOLUME).alias("quote_volume")
    )
    total = F.sum("quote_volume").over(Window.partitionBy("symbol"))
    return hourly.withColumn("share", F.when(total != 0, F.col("quote_volume").cast("double") / total.cast("double")))


def close_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per symbol and UTC day: exact count and approximate p05/p50/p95 of close prices."""
    rows = silver.where(F.col("close_price").isNotNull())
    q = F.percentile_approx("close_price", [0.05, 0.5, 0.95], accuracy)
    out = rows.groupBy("symbol", utc_date_of_ms(F.col("kline_start_time_ms")).alias("date")).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("symbol", "date", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p05", "p50", "p95"])])


def partition_inventory(bronze: DataFrame) -> DataFrame:
    """Per bronze partition (NULL its own value): rows, distinct candles, closed rows and start span."""
    return bronze.groupBy("symbol", "date", "hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("interval", "kline_start_time_ms").alias("candle_keys"),
        F.count_if(is_closed_true()).alias("closed_rows"),
        F.min("kline_start_time_ms").alias("min_start_ms"),
        F.max("kline_start_time_ms").alias("max_start_ms"),
    )


MONOTONE_CHECKS = [
    ("open_price", "changed"),
    ("high_price", "lower"),
    ("low_price", "higher"),
    ("base_volume", "lower"),
    ("quote_volume", "lower"),
    ("trade_count", "lower"),
]


def monotonicity_violations(bronze: DataFrame) -> DataFrame:
    """Bronze updates whose running candle values go backwards against the previous update.

    The predecessor is the distinct update with the greatest (event time, last
    trade id) strictly below the row's own; when several distinct rows share that
    position the greatest of them is used, so the result is deterministic.
    """
    key = CANDLE_KEY
    order = ["event_time_ms", "last_trade_id"]
    rows = key_present(bronze).where(F.col("event_time_ms").isNotNull())
    values = [c for c, _ in MONOTONE_CHECKS]
    positions = rows.groupBy(*key, *order).agg(F.max(F.struct(*values)).alias("_vals"))
    w = Window.partitionBy(*key).orderBy(*[F.asc_nulls_first(c) for c in order])
    prev = positions.select(*[F.col(c).alias(f"_p_{c}") for c in key + order], F.lag("_vals").over(w).alias("_prev"))
    cond = [F.col(c) == F.col(f"_p_{c}") for c in key] + [
        F.col("event_time_ms") == F.col("_p_event_time_ms"),
        F.col("last_trade_id").eqNullSafe(F.col("_p_last_trade_id")),
    ]
    joined = rows.join(prev, cond).where(F.col("_prev").isNotNull())
    flags = []
    for c, kind in MONOTONE_CHECKS:
        cur, before = F.col(c), F.col(f"_prev.{c}")
        broke = {"changed": cur != before, "lower": cur < before, "higher": cur > before}[kind]
        flags.append(F.when(broke, F.lit(c)))
    out = joined.select(*key, "event_time_ms", "last_trade_id", F.array_compact(F.array(*flags)).alias("violations"))
    return out.where(F.size("violations") > 0)


def candles_as_of(flat: DataFrame, as_of_us: int) -> DataFrame:
    """Best update per candle key among those received at or before ``as_of_us`` (epoch microseconds)."""
    rows = key_present(flat).where(F.col("ingestion_time").isNotNull() & (F.unix_micros("ingestion_time") <= F.lit(as_of_us)))
    return best_per_key(rows.select(*BRONZE_COLUMNS), [is_closed_true()] + latest_update_rank())
