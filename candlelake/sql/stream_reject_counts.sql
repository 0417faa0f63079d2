WITH fm AS (
  SELECT *, CASE WHEN json_valid(message) THEN message END AS jv FROM feed_messages
), fo AS (
  SELECT *, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS obj FROM fm
)
SELECT stream, cls AS class, count(*)::BIGINT AS messages FROM (
  SELECT stream, CASE WHEN obj IS NULL THEN 'invalid_json' WHEN json_type(obj, '$.k') IS DISTINCT FROM 'OBJECT' THEN 'no_kline'
                      WHEN json_type(obj, '$.s') IS DISTINCT FROM 'VARCHAR' THEN 'no_symbol' ELSE 'accepted' END AS cls
  FROM fo) GROUP BY ALL
