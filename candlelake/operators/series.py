"""Per-series analytics over silver candles and receive times: gaps, fills, returns, silences."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake.functions.timeutil import MS_PER_DAY, MS_PER_HOUR, MS_PER_MINUTE, exact_timestamp, utc_date_of_ms
from candlelake.operators.sequences import previous_value, running_max, with_halo

SERIES = ["symbol", "interval"]


def minute_starts(silver: DataFrame) -> DataFrame:
    """Silver one-minute candles on the minute grid."""
    return silver.where((F.col("interval") == "1m") & (F.pmod("kline_start_time_ms", F.lit(MS_PER_MINUTE)) == 0))


def candle_gaps(silver: DataFrame, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Every run of missing one-minute candles per symbol and interval (silver is unique per key).

    Without ``bounds``, only runs between two candles count. With ``bounds``, a half-open range
    in epoch milliseconds, all minutes of that range are expected of every series in ``silver``,
    so runs at its edges are reported too, and one that covers it all for a series without candles there.
    """
    starts = minute_starts(silver).select(*SERIES, "kline_start_time_ms")
    if bounds:
        first, end = (-(-ms // MS_PER_MINUTE) * MS_PER_MINUTE for ms in bounds)
        edges = F.explode(F.array(*[F.lit(ms).cast("long") for ms in (first - MS_PER_MINUTE, end)])).alias("kline_start_time_ms")
        within = starts.where((F.col("kline_start_time_ms") >= first) & (F.col("kline_start_time_ms") < end))
        starts = within.unionByName(starts.select(*SERIES).distinct().select(*SERIES, edges))
    prev = previous_value(starts, SERIES, "kline_start_time_ms", MS_PER_DAY, out="_prev")
    gaps = prev.where(F.col("kline_start_time_ms") - F.col("_prev") > MS_PER_MINUTE).select(
        *SERIES,
        (F.col("_prev") + MS_PER_MINUTE).alias("gap_start_ms"),
        (F.col("kline_start_time_ms") - MS_PER_MINUTE).alias("gap_end_ms"),
    )
    return gaps.select(
        *SERIES, "gap_start_ms", "gap_end_ms",
        exact_timestamp("gap_start_ms").alias("gap_start"),
        exact_timestamp("gap_end_ms").alias("gap_end"),
        ((F.col("gap_end_ms") - F.col("gap_start_ms")) / MS_PER_MINUTE + 1).cast("long").alias("missing_candles"),
    )


def missing_fetches(candles: DataFrame, first_ms: int, last_ms: int, most: int = 1000) -> DataFrame:
    """Fetches of at most ``most`` candles that would complete every symbol from ``first_ms`` to ``last_ms``, both included.

    Each run of missing one-minute candles is cut from its start. ``place`` says whether the whole run
    is ``leading`` (begins with the range), ``trailing`` (ends with it) or ``interior``. ``candles`` may repeat keys.
    """
    present = minute_starts(candles).select(*SERIES, "kline_start_time_ms").dropna().distinct()
    runs = candle_gaps(present, (first_ms, last_ms + MS_PER_MINUTE))
    place = F.when(F.col("gap_start_ms") == first_ms, "leading").when(F.col("gap_end_ms") == last_ms, "trailing").otherwise("interior")
    step = most * MS_PER_MINUTE
    starts = F.explode(F.sequence("gap_start_ms", "gap_end_ms", F.lit(step))).alias("start_ms")
    fetches = runs.select("symbol", starts, "gap_end_ms", place.alias("place")).withColumn("end_ms", F.least("gap_end_ms", F.col("start_ms") + step - MS_PER_MINUTE))
    return fetches.select("symbol", "start_ms", "end_ms", ((F.col("end_ms") - F.col("start_ms")) / MS_PER_MINUTE + 1).cast("long").alias("candles"), "place")


def _day(c: str):
    return F.col(c) - F.pmod(F.col(c), F.lit(MS_PER_DAY))


def completeness(silver: DataFrame) -> DataFrame:
    """Per symbol and UTC day of its span: expected, present and missing minutes, and their ratio."""
    starts = minute_starts(silver).select("symbol", "kline_start_time_ms").distinct()
    spans = starts.groupBy("symbol").agg(F.min("kline_start_time_ms").alias("_first"), F.max("kline_start_time_ms").alias("_last"))
    days = spans.select(
        "symbol", "_first", "_last",
        F.explode(F.sequence(_day("_first"), _day("_last"), F.lit(MS_PER_DAY))).alias("_day"),
    )
    expected = days.select(
        "symbol", "_day",
        ((F.least(F.col("_last"), F.col("_day") + MS_PER_DAY - MS_PER_MINUTE) - F.greatest(F.col("_first"), F.col("_day"))) / MS_PER_MINUTE + 1)
        .cast("long").alias("expected"),
    )
    present = starts.groupBy("symbol", _day("kline_start_time_ms").alias("_day")).agg(F.count(F.lit(1)).alias("present"))
    out = expected.join(present, on=["symbol", "_day"], how="left").fillna(0, subset=["present"])
    return out.select(
        "symbol", utc_date_of_ms(F.col("_day")).alias("date"), "expected", "present",
        (F.col("expected") - F.col("present")).alias("missing"),
        (F.col("present") / F.col("expected")).alias("completeness"),
    )


def flat_fill(silver: DataFrame) -> DataFrame:
    """Gap-free one-minute series per symbol; missing minutes become flat zero-volume candles.

    Missing minutes come from the gap runs, each filled with the close of the
    candle just before the gap, so only the gaps themselves are expanded.
    """
    present = minute_starts(silver).select(
        "symbol", "kline_start_time_ms",
        F.col("open_price").alias("open"), F.col("high_price").alias("high"),
        F.col("low_price").alias("low"), F.col("close_price").alias("close"),
        "base_volume", "quote_volume", "trade_count", F.lit(False).alias("filled"),
    )
    gaps = candle_gaps(silver).select("symbol", "gap_start_ms", "gap_end_ms")
    before = present.select("symbol", F.col("kline_start_time_ms").alias("_before"), F.col("close").alias("_fill"))
    runs = gaps.join(before, (gaps.symbol == before.symbol) & (before._before == gaps.gap_start_ms - MS_PER_MINUTE)).select(
        gaps.symbol, "gap_start_ms", "gap_end_ms", "_fill"
    )
    zero_volume = F.lit(0).cast("decimal(28,8)")
    filled = runs.select(
        "symbol",
        F.explode(F.sequence("gap_start_ms", "gap_end_ms", F.lit(MS_PER_MINUTE))).alias("kline_start_time_ms"),
        F.col("_fill").alias("open"), F.col("_fill").alias("high"), F.col("_fill").alias("low"), F.col("_fill").alias("close"),
        zero_volume.alias("base_volume"), zero_volume.alias("quote_volume"),
        F.lit(0).cast("long").alias("trade_count"), F.lit(True).alias("filled"),
    )
    return present.unionByName(filled)


def trade_id_breaks(silver: DataFrame) -> DataFrame:
    """Consecutive silver candles with trades whose trade ids skip or overlap."""
    traded = silver.where((F.col("first_trade_id") >= 0) & (F.col("last_trade_id") >= 0) & F.col("symbol").isNotNull() & F.col("interval").isNotNull())
    ids = traded.select(*SERIES, "kline_start_time_ms", "first_trade_id", "last_trade_id")
    prev = previous_value(ids.select(*SERIES, "kline_start_time_ms"), SERIES, "kline_start_time_ms", MS_PER_DAY, out="prev_start_ms")
    cur = prev.where(F.col("prev_start_ms").isNotNull()).join(ids, on=[*SERIES, "kline_start_time_ms"])
    before = ids.select(*SERIES, F.col("kline_start_time_ms").alias("prev_start_ms"), F.col("last_trade_id").alias("_prev_last"))
    pairs = cur.join(before, on=[*SERIES, "prev_start_ms"])
    expected = F.col("_prev_last") + 1
    return pairs.where(F.col("first_trade_id") != expected).select(
        *SERIES, "prev_start_ms", F.col("kline_start_time_ms").alias("next_start_ms"),
        expected.alias("expected_first_id"), F.col("first_trade_id").alias("actual_first_id"),
        (F.col("first_trade_id") - expected).alias("missing_trades"),
    )


def minute_returns(silver: DataFrame) -> DataFrame:
    """Close-to-close log return against the candle exactly one minute earlier (equi-join on the key)."""
    candles = silver.where((F.col("interval") == "1m") & (F.col("close_price") > 0)).select("symbol", "kline_start_time_ms", F.col("close_price").alias("close"))
    earlier = candles.select("symbol", (F.col("kline_start_time_ms") + MS_PER_MINUTE).alias("kline_start_time_ms"), F.col("close").alias("prev_close"))
    pairs = candles.join(earlier, on=["symbol", "kline_start_time_ms"])
    return pairs.select(
        "symbol", "kline_start_time_ms", "prev_close", "close",
        F.ln(F.col("close").cast("double") / F.col("prev_close").cast("double")).alias("log_return"),
    )


def rolling_volatility(returns: DataFrame, window_ms: int = 60 * MS_PER_MINUTE) -> DataFrame:
    """Sample standard deviation of each symbol's returns in the trailing window (start - window, start].

    Rows are bucketed by day with a copy of each bucket's tail in the next bucket,
    so a trailing window never crosses a task boundary.
    """
    bucket = max(MS_PER_DAY, window_ms)
    tagged = with_halo(returns.select("symbol", "kline_start_time_ms", "log_return"), "kline_start_time_ms", bucket, window_ms)
    trailing = Window.partitionBy("symbol", "_bucket").orderBy("kline_start_time_ms").rangeBetween(-(window_ms - 1), 0)
    stats = tagged.select(
        "symbol", "kline_start_time_ms", "_own",
        F.count("log_return").over(trailing).alias("return_count"),
        F.stddev_samp("log_return").over(trailing).alias("_sd"),
    ).where("_own")
    return stats.select("symbol", "kline_start_time_ms", "return_count", F.when(F.col("return_count") >= 2, F.col("_sd")).alias("volatility"))


def silences(instants: DataFrame, stream: str, at: str, threshold_seconds: float = 90.0) -> DataFrame:
    """Consecutive distinct receive instants of a stream more than ``threshold_seconds`` apart."""
    distinct = instants.where(F.col(stream).isNotNull() & F.col(at).isNotNull()).select(
        F.col(stream).alias("stream"), F.unix_micros(at).alias("_us")
    ).distinct()
    prev = previous_value(distinct, ["stream"], "_us", MS_PER_HOUR * 1000, out="_prev_us")
    gap_us = F.col("_us") - F.col("_prev_us")
    return prev.where(gap_us > F.lit(int(threshold_seconds * 1_000_000))).select(
        "stream",
        F.timestamp_micros("_prev_us").alias("silence_start"),
        F.timestamp_micros("_us").alias("silence_end"),
        (gap_us / 1_000_000.0).alias("silence_seconds"),
    )


def sessions(messages: DataFrame, gap_seconds: float = 90.0) -> DataFrame:
    """Activity sessions per stream: maximal runs of messages at most ``gap_seconds`` apart.

    ``messages`` has ``stream``, ``recv_time``, ``conn_id`` and a boolean ``invalid``.
    Each distinct instant gets the latest session start at or before it by a
    bucketed running max; messages then aggregate per session.
    """
    rows = messages.where(F.col("stream").isNotNull() & F.col("recv_time").isNotNull()).withColumn("_us", F.unix_micros("recv_time"))
    instants = rows.select("stream", "_us").distinct()
    hour_us = MS_PER_HOUR * 1000
    prev = previous_value(instants, ["stream"], "_us", hour_us, out="_prev_us")
    starts = prev.withColumn(
        "_opens", F.when(F.col("_prev_us").isNull() | (F.col("_us") - F.col("_prev_us") > F.lit(int(gap_seconds * 1_000_000))), F.col("_us"))
    )
    assigned = running_max(starts, ["stream"], "_us", "_opens", hour_us, out="_session_us")
    tagged = rows.join(assigned.select("stream", "_us", "_session_us"), on=["stream", "_us"])
    return tagged.groupBy("stream", "_session_us").agg(
        F.max("recv_time").alias("session_end"),
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("conn_id").alias("connections"),
        F.count_if("invalid").alias("invalid"),
    ).select("stream", F.timestamp_micros("_session_us").alias("session_start"), "session_end", "messages", "connections", "invalid")


def out_of_order(rows: DataFrame) -> DataFrame:
    """Per stream and receive day: updates, those received after a later-stamped update, worst delay.

    ``prior_max`` is the greatest event time among strictly earlier receive instants
    of the stream, from a bucketed running max over per-instant maxima.
    """
    rows = rows.where(F.col("stream").isNotNull() & F.col("ingestion_time").isNotNull() & F.col("event_time_ms").isNotNull()).withColumn(
        "_us", F.unix_micros("ingestion_time")
    )
    per_instant = rows.groupBy("stream", "_us").agg(F.max("event_time_ms").alias("_inst_max"))
    prior = running_max(per_instant, ["stream"], "_us", "_inst_max", MS_PER_HOUR * 1000, out="_prior_max", inclusive=False)
    joined = rows.join(prior.select("stream", "_us", "_prior_max"), on=["stream", "_us"])
    late = F.col("event_time_ms") < F.col("_prior_max")
    day = utc_date_of_ms(F.floor(F.col("_us") / 1000))
    return joined.groupBy("stream", day.alias("date")).agg(
        F.count(F.lit(1)).alias("updates"),
        F.count_if(late).alias("out_of_order"),
        F.max(F.when(late, F.col("_prior_max") - F.col("event_time_ms"))).alias("max_delay_ms"),
    )
