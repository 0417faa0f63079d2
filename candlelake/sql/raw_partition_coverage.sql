WITH p0 AS (
  SELECT *,
    (start_date IS NULL OR trim(start_date) = '' OR start_hour IS NULL OR trim(start_hour) = ''
     OR end_date IS NULL OR trim(end_date) = '' OR end_hour IS NULL OR trim(end_hour) = '') AS missing,
    CASE WHEN regexp_full_match(trim(start_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(start_date), '%Y-%m-%d') END AS sd,
    CASE WHEN regexp_full_match(trim(end_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(end_date), '%Y-%m-%d') END AS ed,
    CASE WHEN regexp_full_match(trim(start_hour), '[0-9]{1,2}') AND trim(start_hour)::INT BETWEEN 0 AND 23 THEN trim(start_hour)::INT END AS sh,
    CASE WHEN regexp_full_match(trim(end_hour), '[0-9]{1,2}') AND trim(end_hour)::INT BETWEEN 0 AND 23 THEN trim(end_hour)::INT END AS eh
  FROM run_requests
), valid AS (
  SELECT run_id, symbol AS req_symbol, as_of, epoch_ms(sd) + sh * 3600000 AS s_ms, epoch_ms(ed) + eh * 3600000 AS e_ms
  FROM p0 WHERE NOT missing AND epoch_ms(sd) + sh * 3600000 < epoch_ms(ed) + eh * 3600000
), vhours AS (
  SELECT *, unnest(range(s_ms, e_ms, 3600000)) AS hour_ms FROM valid
), parts AS (
  SELECT DISTINCT symbol, epoch_ms(strptime(date, '%Y-%m-%d')) + TRY_CAST(hour AS INT) * 3600000 AS hour_ms FROM raw_kline_lines
), f AS (
  SELECT v.run_id, v.hour_ms,
    EXISTS (SELECT 1 FROM parts p WHERE p.hour_ms = v.hour_ms AND (v.req_symbol IS NULL OR p.symbol = v.req_symbol)) AS found
  FROM vhours v
)
SELECT run_id, make_timestamptz(hour_ms * 1000) AS hour_start, found, NOT bool_or(found) OVER (PARTITION BY run_id) AS all_missing FROM f
