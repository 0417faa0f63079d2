WITH parsed AS (
  SELECT recv_time, CASE WHEN json_valid(message) THEN message END AS m FROM feed_messages
), updates AS (
  SELECT m->>'$.s' AS symbol, TRY_CAST(m->>'$.k.t' AS BIGINT) AS kline_start_time_ms, lower(trim(m->>'$.k.x')) = 'true' AS closed, recv_time
  FROM parsed WHERE json_type(m) = 'OBJECT' AND json_type(m, '$.k') = 'OBJECT' AND m->>'$.k.i' = '1m'
)
SELECT symbol, kline_start_time_ms, make_timestamptz((kline_start_time_ms + 180000) * 1000) AS deadline, max(recv_time) AS last_update_time
FROM updates
WHERE symbol IS NOT NULL AND kline_start_time_ms IS NOT NULL AND epoch_us(recv_time) <= (kline_start_time_ms + 180000) * 1000
GROUP BY symbol, kline_start_time_ms
HAVING NOT coalesce(bool_or(closed), false)
