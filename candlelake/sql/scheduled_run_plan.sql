WITH p AS (
  SELECT *,
    (start_date IS NULL OR trim(start_date) = '' OR start_hour IS NULL OR trim(start_hour) = ''
     OR end_date IS NULL OR trim(end_date) = '' OR end_hour IS NULL OR trim(end_hour) = '') AS missing,
    CASE WHEN regexp_full_match(trim(start_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(start_date), '%Y-%m-%d') END AS sd,
    CASE WHEN regexp_full_match(trim(end_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(end_date), '%Y-%m-%d') END AS ed,
    CASE WHEN regexp_full_match(trim(start_hour), '[0-9]{1,2}') AND trim(start_hour)::INT BETWEEN 0 AND 23 THEN trim(start_hour)::INT END AS sh,
    CASE WHEN regexp_full_match(trim(end_hour), '[0-9]{1,2}') AND trim(end_hour)::INT BETWEEN 0 AND 23 THEN trim(end_hour)::INT END AS eh
  FROM run_requests
), q AS (
  SELECT *, epoch_ms(sd) + sh * 3600000 AS s_ms, epoch_ms(ed) + eh * 3600000 AS e_ms FROM p
)
SELECT run_id, symbol, "trigger",
  CASE WHEN missing THEN 'missing_parameter'
       WHEN s_ms IS NULL OR e_ms IS NULL THEN 'invalid_value'
       WHEN s_ms >= e_ms THEN 'empty_range' ELSE 'ok' END AS status,
  CASE WHEN s_ms IS NOT NULL AND e_ms IS NOT NULL THEN make_timestamptz(s_ms * 1000) END AS range_start,
  CASE WHEN s_ms IS NOT NULL AND e_ms IS NOT NULL THEN make_timestamptz(e_ms * 1000) END AS range_end,
  CASE WHEN NOT missing AND s_ms < e_ms THEN ((e_ms - s_ms) // 3600000)::INTEGER END AS hour_count
FROM q
