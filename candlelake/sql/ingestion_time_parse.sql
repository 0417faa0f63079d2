WITH p AS (
  SELECT file_name, CASE WHEN json_type(obj, '$.ingestion_time') = 'VARCHAR' THEN obj->>'$.ingestion_time' END AS ingestion_time_text
  FROM (SELECT file_name, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS obj
        FROM (SELECT file_name, CASE WHEN json_valid(value) THEN value END AS jv FROM raw_kline_lines))
), t AS (
  SELECT *, CASE WHEN regexp_full_match(ingestion_time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?[+-][0-9]{2}:[0-9]{2}') THEN TRY_CAST(ingestion_time_text AS TIMESTAMPTZ) END AS ingestion_time
  FROM p WHERE ingestion_time_text IS NOT NULL
)
SELECT file_name, ingestion_time_text, ingestion_time, strftime(ingestion_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS iso_utc FROM t
