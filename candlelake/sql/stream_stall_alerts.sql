WITH times AS (SELECT DISTINCT stream, recv_time FROM feed_messages),
seq AS (SELECT stream, recv_time, lead(recv_time) OVER (PARTITION BY stream ORDER BY recv_time) AS next_time FROM times)
SELECT stream, recv_time AS last_message_time, recv_time + INTERVAL 90 SECOND AS alert_time
FROM seq WHERE next_time IS NULL OR next_time > recv_time + INTERVAL 90 SECOND
