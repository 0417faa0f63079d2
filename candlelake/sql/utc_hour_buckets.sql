SELECT DISTINCT kline_start_time_ms,
       strftime(make_timestamp(kline_start_time_ms * 1000), '%Y-%m-%d') AS date,
       strftime(make_timestamp(kline_start_time_ms * 1000), '%H') AS hour,
       kline_start_time_ms - (kline_start_time_ms % 3600000) AS hour_start_ms
FROM bronze_klines WHERE kline_start_time_ms IS NOT NULL
