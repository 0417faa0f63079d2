WITH w AS (
  SELECT *, CASE WHEN regexp_full_match("interval", '[0-9]{1,9}[mhd]') AND TRY_CAST(left("interval", -1) AS BIGINT) > 0
                 THEN TRY_CAST(left("interval", -1) AS BIGINT) * CASE right("interval", 1) WHEN 'm' THEN 60000 WHEN 'h' THEN 3600000 ELSE 86400000 END END AS width
  FROM bronze_klines
), r AS (
  SELECT *,
    list_filter([
      CASE WHEN NOT (symbol IS NOT NULL AND "interval" IS NOT NULL AND kline_start_time_ms IS NOT NULL AND kline_close_time_ms IS NOT NULL
        AND open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL AND close_price IS NOT NULL
        AND base_volume IS NOT NULL AND quote_volume IS NOT NULL) THEN 'required' END,
      CASE WHEN NOT (open_price > 0 AND high_price > 0 AND low_price > 0 AND close_price > 0) THEN 'positive_prices' END,
      CASE WHEN NOT (low_price <= open_price AND open_price <= high_price AND low_price <= close_price AND close_price <= high_price) THEN 'price_bounds' END,
      CASE WHEN NOT (base_volume >= 0 AND quote_volume >= 0 AND taker_buy_base_volume >= 0 AND taker_buy_quote_volume >= 0) THEN 'non_negative_volumes' END,
      CASE WHEN NOT (taker_buy_base_volume <= base_volume AND taker_buy_quote_volume <= quote_volume) THEN 'taker_within_total' END,
      CASE WHEN kline_start_time_ms IS NOT NULL AND "interval" IS NOT NULL AND NOT coalesce(kline_start_time_ms % width = 0, false) THEN 'aligned_start' END,
      CASE WHEN kline_start_time_ms IS NOT NULL AND kline_close_time_ms IS NOT NULL AND "interval" IS NOT NULL
           AND NOT coalesce(kline_close_time_ms = kline_start_time_ms + width - 1, false) THEN 'close_matches' END
    ], lambda x: x IS NOT NULL) AS failed_rules
  FROM w
)
SELECT "ingestion_time", "source_system", "stream", "event_type", "event_time_ms", "event_time", "kline_start_time_ms", "kline_start_time", "kline_close_time_ms", "kline_close_time", "interval", "open_price", "high_price", "low_price", "close_price", "base_volume", "quote_volume", "trade_count", "is_closed", "first_trade_id", "last_trade_id", "taker_buy_base_volume", "taker_buy_quote_volume", "symbol", "date", "hour", failed_rules FROM r WHERE len(failed_rules) > 0
