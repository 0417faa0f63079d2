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
c AS (SELECT * FROM silver WHERE "interval" = '1m' AND kline_start_time_ms % 60000 = 0),
span AS (SELECT symbol, min(kline_start_time_ms) AS f, max(kline_start_time_ms) AS l FROM c GROUP BY symbol),
grid AS (SELECT symbol, unnest(range(f, l + 1, 60000)) AS kline_start_time_ms FROM span),
j AS (
  SELECT g.symbol, g.kline_start_time_ms, c.open_price, c.high_price, c.low_price, c.close_price, c.base_volume, c.quote_volume, c.trade_count,
         c.kline_start_time_ms IS NULL AS filled,
         last_value(c.close_price IGNORE NULLS) OVER (PARTITION BY g.symbol ORDER BY g.kline_start_time_ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carried,
         last_value(CASE WHEN c.kline_start_time_ms IS NOT NULL THEN g.kline_start_time_ms END IGNORE NULLS) OVER (PARTITION BY g.symbol ORDER BY g.kline_start_time_ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carried_at
  FROM grid g LEFT JOIN c USING (symbol, kline_start_time_ms)
), k AS (
  SELECT j.*, c2.close_price AS fill FROM j LEFT JOIN c c2 ON c2.symbol = j.symbol AND c2.kline_start_time_ms = j.carried_at
)
SELECT symbol, kline_start_time_ms,
       CASE WHEN filled THEN fill ELSE open_price END AS open,
       CASE WHEN filled THEN fill ELSE high_price END AS high,
       CASE WHEN filled THEN fill ELSE low_price END AS low,
       CASE WHEN filled THEN fill ELSE close_price END AS close,
       CASE WHEN filled THEN 0::DECIMAL(28,8) ELSE base_volume END AS base_volume,
       CASE WHEN filled THEN 0::DECIMAL(28,8) ELSE quote_volume END AS quote_volume,
       CASE WHEN filled THEN 0::BIGINT ELSE trade_count END AS trade_count,
       filled
FROM k
