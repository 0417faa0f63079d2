SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, "interval", kline_start_time_ms
    ORDER BY coalesce(is_closed, false) DESC, event_time_ms DESC NULLS LAST, last_trade_id DESC NULLS LAST,
             ingestion_time DESC NULLS LAST, "ingestion_time" DESC NULLS LAST, "source_system" DESC NULLS LAST, "stream" DESC NULLS LAST, "event_type" DESC NULLS LAST, "event_time_ms" DESC NULLS LAST, "event_time" DESC NULLS LAST, "kline_start_time_ms" DESC NULLS LAST, "kline_start_time" DESC NULLS LAST, "kline_close_time_ms" DESC NULLS LAST, "kline_close_time" DESC NULLS LAST, "interval" DESC NULLS LAST, "open_price" DESC NULLS LAST, "high_price" DESC NULLS LAST, "low_price" DESC NULLS LAST, "close_price" DESC NULLS LAST, "base_volume" DESC NULLS LAST, "quote_volume" DESC NULLS LAST, "trade_count" DESC NULLS LAST, "is_closed" DESC NULLS LAST, "first_trade_id" DESC NULLS LAST, "last_trade_id" DESC NULLS LAST, "taker_buy_base_volume" DESC NULLS LAST, "taker_buy_quote_volume" DESC NULLS LAST, "symbol" DESC NULLS LAST, "date" DESC NULLS LAST, "hour" DESC NULLS LAST
  ) AS rn
  FROM bronze_klines
  WHERE symbol IS NOT NULL AND "interval" IS NOT NULL AND kline_start_time_ms IS NOT NULL
) WHERE rn = 1
