WITH fm AS (
  SELECT *, CASE WHEN json_valid(message) THEN message END AS jv FROM feed_messages
), fo AS (
  SELECT *, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS obj FROM fm
), l AS (
  SELECT conn_id, recv_time, CASE WHEN json_type(obj, '$.s') = 'VARCHAR' THEN obj->>'$.s' ELSE 'UNKNOWN' END AS symbol,
         (epoch_us(recv_time) // 300000000 + 1) * 300000000 AS lt
  FROM fo WHERE obj IS NOT NULL
)
SELECT conn_id, recv_time, symbol, make_timestamptz(lt) AS landing_time,
  strftime(make_timestamp(lt), '%Y-%m-%d') AS date, strftime(make_timestamp(lt), '%H') AS hour FROM l
