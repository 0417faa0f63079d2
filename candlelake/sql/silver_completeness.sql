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
starts AS (
  SELECT DISTINCT symbol, kline_start_time_ms AS s FROM silver WHERE "interval" = '1m' AND kline_start_time_ms % 60000 = 0
), span AS (
  SELECT symbol, min(s) AS f, max(s) AS l FROM starts GROUP BY symbol
), days AS (
  SELECT symbol, f, l, unnest(range(f - f % 86400000, l - l % 86400000 + 1, 86400000)) AS d FROM span
), present AS (
  SELECT symbol, s - s % 86400000 AS d, count(*) AS present FROM starts GROUP BY ALL
)
SELECT days.symbol, strftime(make_timestamp(days.d * 1000), '%Y-%m-%d') AS date,
       ((least(l, days.d + 86400000 - 60000) - greatest(f, days.d)) // 60000 + 1)::BIGINT AS expected,
       coalesce(present, 0)::BIGINT AS present,
       (((least(l, days.d + 86400000 - 60000) - greatest(f, days.d)) // 60000 + 1) - coalesce(present, 0))::BIGINT AS missing,
       coalesce(present, 0) / ((least(l, days.d + 86400000 - 60000) - greatest(f, days.d)) // 60000 + 1)::DOUBLE AS completeness
FROM days LEFT JOIN present USING (symbol, d)
