WITH p AS (
  SELECT run_id, symbol,
    CASE WHEN regexp_full_match(trim(start_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(trim(start_hour), '[0-9]{1,2}') AND trim(start_hour)::INT <= 23
         THEN epoch_ms(try_strptime(trim(start_date), '%Y-%m-%d')) + trim(start_hour)::INT * 3600000 END AS s,
    CASE WHEN regexp_full_match(trim(end_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(trim(end_hour), '[0-9]{1,2}') AND trim(end_hour)::INT <= 23
         THEN epoch_ms(try_strptime(trim(end_date), '%Y-%m-%d')) + trim(end_hour)::INT * 3600000 END AS e
  FROM run_requests
), v AS (SELECT * FROM p WHERE s IS NOT NULL AND e IS NOT NULL AND s < e)
SELECT a.run_id AS run_id_a, b.run_id AS run_id_b,
       make_timestamptz(greatest(a.s, b.s) * 1000) AS overlap_start, make_timestamptz(least(a.e, b.e) * 1000) AS overlap_end,
       ((least(a.e, b.e) - greatest(a.s, b.s)) // 3600000)::INTEGER AS overlap_hours
FROM v a JOIN v b ON a.run_id < b.run_id AND greatest(a.s, b.s) < least(a.e, b.e)
  AND (a.symbol IS NULL OR b.symbol IS NULL OR a.symbol = b.symbol)
