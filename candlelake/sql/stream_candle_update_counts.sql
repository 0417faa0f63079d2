WITH fm AS (
  SELECT *, CASE WHEN json_valid(message) THEN message END AS jv FROM feed_messages
), fo AS (
  SELECT *, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS obj FROM fm
), r AS (
  SELECT obj->>'$.s' AS symbol, TRY_CAST(obj->>'$.k.t' AS BIGINT) AS t, TRY_CAST(obj->>'$.E' AS BIGINT) AS e,
         CASE lower(trim(obj->>'$.k.x')) WHEN 'true' THEN true WHEN 'false' THEN false END AS x
  FROM fo WHERE obj IS NOT NULL AND json_type(obj, '$.k') = 'OBJECT'
)
SELECT symbol, t AS kline_start_time_ms, count(*)::BIGINT AS updates, count(*) FILTER (WHERE x)::BIGINT AS closed_updates, max(e) AS last_event_ms
FROM r WHERE symbol IS NOT NULL AND t IS NOT NULL GROUP BY ALL
