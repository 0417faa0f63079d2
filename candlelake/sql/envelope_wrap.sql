WITH fm AS (
  SELECT *, CASE WHEN json_valid(message) THEN message END AS jv FROM feed_messages
), fo AS (
  SELECT *, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS obj FROM fm
)
SELECT conn_id, recv_time,
  '{"ingestion_time":"' || strftime(recv_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
    || CASE WHEN epoch_us(recv_time) % 1000000 = 0 THEN '' ELSE '.' || lpad((epoch_us(recv_time) % 1000000)::VARCHAR, 6, '0') END
    || '+00:00","source_system":"kestrelx","stream":' || to_json(stream)::VARCHAR || ',"payload":'
    || regexp_replace(message, '[\r\n]', '', 'g') || '}' AS line
FROM fo WHERE obj IS NOT NULL
