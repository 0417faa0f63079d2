SELECT symbol, date, hour, count(*)::BIGINT AS rows,
       count(DISTINCT CASE WHEN "interval" IS NOT NULL AND kline_start_time_ms IS NOT NULL THEN ("interval", kline_start_time_ms) END)::BIGINT AS candle_keys,
       count(*) FILTER (WHERE is_closed)::BIGINT AS closed_rows,
       min(kline_start_time_ms) AS min_start_ms, max(kline_start_time_ms) AS max_start_ms
FROM bronze_klines GROUP BY symbol, date, hour
