WITH d AS (SELECT DISTINCT stream, recv_time FROM feed_messages WHERE stream IS NOT NULL AND recv_time IS NOT NULL),
s AS (SELECT stream, lag(recv_time) OVER (PARTITION BY stream ORDER BY recv_time) AS p, recv_time AS t FROM d)
SELECT stream, p AS silence_start, t AS silence_end, (epoch_us(t) - epoch_us(p)) / 1e6 AS silence_seconds
FROM s WHERE epoch_us(t) - epoch_us(p) > 90000000
