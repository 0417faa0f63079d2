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
sup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, "interval", kline_start_time_ms
      ORDER BY event_time_ms DESC NULLS LAST, last_trade_id DESC NULLS LAST, ingestion_time DESC NULLS LAST,
               "ingestion_time" DESC NULLS LAST, "source_system" DESC NULLS LAST, "stream" DESC NULLS LAST, "event_type" DESC NULLS LAST, "event_time_ms" DESC NULLS LAST, "event_time" DESC NULLS LAST, "kline_start_time_ms" DESC NULLS LAST, "kline_start_time" DESC NULLS LAST, "kline_close_time_ms" DESC NULLS LAST, "kline_close_time" DESC NULLS LAST, "interval" DESC NULLS LAST, "open_price" DESC NULLS LAST, "high_price" DESC NULLS LAST, "low_price" DESC NULLS LAST, "close_price" DESC NULLS LAST, "base_volume" DESC NULLS LAST, "quote_volume" DESC NULLS LAST, "trade_count" DESC NULLS LAST, "is_closed" DESC NULLS LAST, "first_trade_id" DESC NULLS LAST, "last_trade_id" DESC NULLS LAST, "taker_buy_base_volume" DESC NULLS LAST, "taker_buy_quote_volume" DESC NULLS LAST, "symbol" DESC NULLS LAST, "date" DESC NULLS LAST, "hour" DESC NULLS LAST) AS rn
    FROM supplied_klines
    WHERE is_closed AND symbol IS NOT NULL AND "interval" IS NOT NULL AND kline_start_time_ms IS NOT NULL
  ) WHERE rn = 1
)
SELECT s.symbol, s."interval", s.kline_start_time_ms,
       list_filter([
         CASE WHEN s.open_price IS DISTINCT FROM p.open_price THEN 'open_price' END,
         CASE WHEN s.high_price IS DISTINCT FROM p.high_price THEN 'high_price' END,
         CASE WHEN s.low_price IS DISTINCT FROM p.low_price THEN 'low_price' END,
         CASE WHEN s.close_price IS DISTINCT FROM p.close_price THEN 'close_price' END,
         CASE WHEN s.base_volume IS DISTINCT FROM p.base_volume THEN 'base_volume' END,
         CASE WHEN s.quote_volume IS DISTINCT FROM p.quote_volume THEN 'quote_volume' END,
         CASE WHEN s.trade_count IS DISTINCT FROM p.trade_count THEN 'trade_count' END], lambda x: x IS NOT NULL) AS differing,
       (p.close_price - s.close_price)::DECIMAL(21,8) AS close_diff
FROM silver s JOIN sup p USING (symbol, "interval", kline_start_time_ms)
