WITH fm AS (
  SELECT *, CASE WHEN json_valid(message) THEN message END AS jv FROM feed_messages
), fo AS (
  SELECT *, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS obj FROM fm
), d AS (
  SELECT stream, recv_time, conn_id, obj IS NULL AS invalid FROM fo WHERE stream IS NOT NULL AND recv_time IS NOT NULL
), i AS (SELECT DISTINCT stream, recv_time FROM d),
g AS (SELECT stream, recv_time, CASE WHEN lag(recv_time) OVER w IS NULL OR epoch_us(recv_time) - epoch_us(lag(recv_time) OVER w) > 90000000 THEN 1 ELSE 0 END AS opens
      FROM i WINDOW w AS (PARTITION BY stream ORDER BY recv_time)),
k AS (SELECT stream, recv_time, sum(opens) OVER (PARTITION BY stream ORDER BY recv_time ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT d.stream, min(d.recv_time) AS session_start, max(d.recv_time) AS session_end, count(*)::BIGINT AS messages,
  count(DISTINCT conn_id)::BIGINT AS connections, count(*) FILTER (WHERE invalid)::BIGINT AS invalid
FROM d JOIN k USING (stream, recv_time) GROUP BY d.stream, k.sid
