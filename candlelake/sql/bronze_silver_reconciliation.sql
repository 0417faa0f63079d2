WITH k AS (
  SELECT symbol, "interval", kline_start_time_ms, count(*) AS n, bool_or(coalesce(is_closed, false)) AS closed
  FROM bronze_klines
  WHERE symbol IS NOT NULL AND "interval" IS NOT NULL AND kline_start_time_ms IS NOT NULL
  GROUP BY ALL
)
SELECT symbol, strftime(make_timestamp(kline_start_time_ms * 1000), '%Y-%m-%d') AS date,
       sum(n)::BIGINT AS bronze_rows, count(*)::BIGINT AS candle_keys,
       count(*) FILTER (WHERE closed)::BIGINT AS silver_rows, count(*) FILTER (WHERE NOT closed)::BIGINT AS open_only_keys
FROM k GROUP BY ALL
