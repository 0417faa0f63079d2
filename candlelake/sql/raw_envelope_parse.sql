WITH lines AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS jv FROM raw_kline_lines
), objs AS (
  SELECT *, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS obj FROM lines
)
SELECT symbol, date, hour, file_name,
  CASE WHEN json_type(obj, '$.ingestion_time') = 'VARCHAR' THEN obj->>'$.ingestion_time' END AS ingestion_time_text,
  CASE WHEN json_type(obj, '$.source_system') = 'VARCHAR' THEN obj->>'$.source_system' END AS source_system,
  CASE WHEN json_type(obj, '$.stream') = 'VARCHAR' THEN obj->>'$.stream' END AS stream,
  coalesce(json_type(obj, '$.payload') = 'OBJECT', false) AS has_payload
FROM objs
