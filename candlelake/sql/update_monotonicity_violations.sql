WITH k AS (
  SELECT * FROM bronze_klines WHERE symbol IS NOT NULL AND "interval" IS NOT NULL AND kline_start_time_ms IS NOT NULL AND event_time_ms IS NOT NULL
), pos AS (
  SELECT symbol, "interval", kline_start_time_ms, event_time_ms, last_trade_id,
         max((open_price, high_price, low_price, base_volume, quote_volume, trade_count)) AS vals
  FROM k GROUP BY ALL
), prev AS (
  SELECT *, lag(vals) OVER (PARTITION BY symbol, "interval", kline_start_time_ms ORDER BY event_time_ms, last_trade_id NULLS FIRST) AS p FROM pos
), j AS (
  SELECT k.symbol, k."interval", k.kline_start_time_ms, k.event_time_ms, k.last_trade_id,
    list_filter([
      CASE WHEN k.open_price <> p.p[1] THEN 'open_price' END,
      CASE WHEN k.high_price < p.p[2] THEN 'high_price' END,
      CASE WHEN k.low_price > p.p[3] THEN 'low_price' END,
      CASE WHEN k.base_volume < p.p[4] THEN 'base_volume' END,
      CASE WHEN k.quote_volume < p.p[5] THEN 'quote_volume' END,
      CASE WHEN k.trade_count < p.p[6] THEN 'trade_count' END], lambda x: x IS NOT NULL) AS violations
  FROM k JOIN prev p ON k.symbol = p.symbol AND k."interval" = p."interval" AND k.kline_start_time_ms = p.kline_start_time_ms
    AND k.event_time_ms = p.event_time_ms AND k.last_trade_id IS NOT DISTINCT FROM p.last_trade_id
  WHERE p.p IS NOT NULL
)
SELECT * FROM j WHERE len(violations) > 0
