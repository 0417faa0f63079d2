SELECT event_time_ms, make_timestamptz((event_time_ms // 1000) * 1000000) AS event_time_s, make_timestamptz(event_time_ms * 1000) AS event_time_exact,
       kline_start_time_ms, make_timestamptz((kline_start_time_ms // 1000) * 1000000) AS kline_start_s, make_timestamptz(kline_start_time_ms * 1000) AS kline_start_exact,
       kline_close_time_ms, make_timestamptz((kline_close_time_ms // 1000) * 1000000) AS kline_close_s, make_timestamptz(kline_close_time_ms * 1000) AS kline_close_exact
FROM bronze_klines
