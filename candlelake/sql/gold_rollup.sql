WITH silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, "interval", kline_start_time_ms
      ORDER BY event_time_ms DESC NULLS LAST, last_trade_id DESC NULLS LAST, ingestion_time DESC NULLS LAST,
               "ingestion_time" DESC NULLS LAST, "source_system" DESC NULLS LAST, "stream" DESC NULLS LAST, "event_type" DESC NULLS LAST, "event_time_ms" DESC NULLS LAST, "event_time" DESC NULLS LAST, "kline_start_time_ms" DESC NULLS LAST, "kline_start_time" DESC NULLS LAST, "kline_close_time_ms" DESC NULLS LAST, "kline_close_time" DESC NULLS LAST, "interval" DESC NULLS LAST, "open_price" DESC NULLS LAST, "high_price" DESC NULLS LAST, "low_price" DESC NULLS LAST, "close_price" DESC NULLS LAST, "base_volume" DESC NULLS LAST, "quote_volume" DESC NULLS LAST, "trade_count" DESC NULLS LAST, "is_closed" DESC NULLS LAST, "first_trade_id" DESC NULLS LAST, "last_trade_id" DESC NULLS LAST, "taker_buy_base_volume" DESC NULLS LAST, "taker_buy_quote_volume" DESC NULLS LAST, "symbol" DESC NULLS LAST, "date" DESC NULLS LAST, "hour" DESC NULLS LAST) AS rn
    FROM bronze_klines
    WHERE is_closed AND symbol IS NOT NULL AND "interval" IS NOT NULL AND kline_start_time_ms IS NOT NULL
  ) WHERE rn = 1
),
c AS (
  SELECT *, '5m' AS width, kline_start_time_ms - kline_start_time_ms % 300000 AS bucket_start_ms FROM silver WHERE "interval" = '1m'
  UNION ALL
  SELECT *, '1h' AS width, kline_start_time_ms - kline_start_time_ms % 3600000 AS bucket_start_ms FROM silver WHERE "interval" = '1m'
  UNION ALL
  SELECT *, '1d' AS width, kline_start_time_ms - kline_start_time_ms % 86400000 AS bucket_start_ms FROM silver WHERE "interval" = '1m'
)
SELECT symbol, width, bucket_start_ms, make_timestamptz(bucket_start_ms * 1000) AS bucket_start,
       arg_min_null(open_price, kline_start_time_ms) AS open, max(high_price) AS high, min(low_price) AS low,
       arg_max_null(close_price, kline_start_time_ms) AS close,
       sum(base_volume)::DECIMAL(38,8) AS base_volume, sum(quote_volume)::DECIMAL(38,8) AS quote_volume,
       sum(trade_count)::BIGINT AS trade_count,
       CASE WHEN sum(base_volume) <> 0 THEN sum(quote_volume)::DOUBLE / sum(base_volume)::DOUBLE END AS vwap,
       count(*)::BIGINT AS candle_count
FROM c GROUP BY symbol, width, bucket_start_ms
