WITH lines AS (
  SELECT CASE WHEN json_valid(value) THEN value END AS jv FROM raw_kline_lines
), objs AS (
  SELECT jv AS obj FROM lines WHERE json_type(jv) = 'OBJECT' AND json_type(jv, '$.payload') = 'OBJECT'
)
SELECT field, present, failed FROM (
SELECT 0 AS o, 'E' AS field, count(*) FILTER (WHERE present)::BIGINT AS present,
    count(*) FILTER (WHERE present AND (TRY_CAST(v AS BIGINT) IS NULL OR NOT regexp_full_match(trim(v), '[+-]?[0-9]+')))::BIGINT AS failed
  FROM (SELECT coalesce(json_type(obj, '$.payload.E') NOT IN ('NULL'), false) AS present, obj->>'$.payload.E' AS v FROM objs)
UNION ALL
SELECT 1 AS o, 't' AS field, count(*) FILTER (WHERE present)::BIGINT AS present,
    count(*) FILTER (WHERE present AND (TRY_CAST(v AS BIGINT) IS NULL OR NOT regexp_full_match(trim(v), '[+-]?[0-9]+')))::BIGINT AS failed
  FROM (SELECT coalesce(json_type(obj, '$.payload.k.t') NOT IN ('NULL'), false) AS present, obj->>'$.payload.k.t' AS v FROM objs)
UNION ALL
SELECT 2 AS o, 'T' AS field, count(*) FILTER (WHERE present)::BIGINT AS present,
    count(*) FILTER (WHERE present AND (TRY_CAST(v AS BIGINT) IS NULL OR NOT regexp_full_match(trim(v), '[+-]?[0-9]+')))::BIGINT AS failed
  FROM (SELECT coalesce(json_type(obj, '$.payload.k.T') NOT IN ('NULL'), false) AS present, obj->>'$.payload.k.T' AS v FROM objs)
UNION ALL
SELECT 3 AS o, 'f' AS field, count(*) FILTER (WHERE present)::BIGINT AS present,
    count(*) FILTER (WHERE present AND (TRY_CAST(v AS BIGINT) IS NULL OR NOT regexp_full_match(trim(v), '[+-]?[0-9]+')))::BIGINT AS failed
  FROM (SELECT coalesce(json_type(obj, '$.payload.k.f') NOT IN ('NULL'), false) AS present, obj->>'$.payload.k.f' AS v FROM objs)
UNION ALL
SELECT 4 AS o, 'L' AS field, count(*) FILTER (WHERE present)::BIGINT AS present,
    count(*) FILTER (WHERE present AND (TRY_CAST(v AS BIGINT) IS NULL OR NOT regexp_full_match(trim(v), '[+-]?[0-9]+')))::BIGINT AS failed
  FROM (SELECT coalesce(json_type(obj, '$.payload.k.L') NOT IN ('NULL'), false) AS present, obj->>'$.payload.k.L' AS v FROM objs)
UNION ALL
SELECT 5 AS o, 'n' AS field, count(*) FILTER (WHERE present)::BIGINT AS present,
    count(*) FILTER (WHERE present AND (TRY_CAST(v AS BIGINT) IS NULL OR NOT regexp_full_match(trim(v), '[+-]?[0-9]+')))::BIGINT AS failed
  FROM (SELECT coalesce(json_type(obj, '$.payload.k.n') NOT IN ('NULL'), false) AS present, obj->>'$.payload.k.n' AS v FROM objs)
UNION ALL
SELECT 6 AS o, 'x' AS field, count(*) FILTER (WHERE present)::BIGINT AS present,
    count(*) FILTER (WHERE present AND (lower(trim(v)) NOT IN ('true', 'false')))::BIGINT AS failed
  FROM (SELECT coalesce(json_type(obj, '$.payload.k.x') NOT IN ('NULL'), false) AS present, obj->>'$.payload.k.x' AS v FROM objs)
UNION ALL
SELECT 7 AS o, 'o' AS field, count(*) FILTER (WHERE present)::BIGINT AS present,
    count(*) FILTER (WHERE present AND (TRY_CAST(v AS DECIMAL(20,8)) IS NULL))::BIGINT AS failed
  FROM (SELECT coalesce(json_type(obj, '$.payload.k.o') NOT IN ('NULL'), false) AS present, obj->>'$.payload.k.o' AS v FROM objs)
UNION ALL
SELECT 8 AS o, 'h' AS field, count(*) FILTER (WHERE present)::BIGINT AS present,
    count(*) FILTER (WHERE present AND (TRY_CAST(v AS DECIMAL(20,8)) IS NULL))::BIGINT AS failed
  FROM (SELECT coalesce(json_type(obj, '$.payload.k.h') NOT IN ('NULL'), false) AS present, obj->>'$.payload.k.h' AS v FROM objs)
UNION ALL
SELECT 9 AS o, 'l' AS field, count(*) FILTER (WHERE present)::BIGINT AS present,
    count(*) FILTER (WHERE present AND (TRY_CAST(v AS DECIMAL(20,8)) IS NULL))::BIGINT AS failed
  FROM (SELECT coalesce(json_type(obj, '$.payload.k.l') NOT IN ('NULL'), false) AS present, obj->>'$.payload.k.l' AS v FROM objs)
UNION ALL
SELECT 10 AS o, 'c' AS field, count(*) FILTER (WHERE present)::BIGINT AS present,
    count(*) FILTER (WHERE present AND (TRY_CAST(v AS DECIMAL(20,8)) IS NULL))::BIGINT AS failed
  FROM (SELECT coalesce(json_type(obj, '$.payload.k.c') NOT IN ('NULL'), false) AS present, obj->>'$.payload.k.c' AS v FROM objs)
UNION ALL
SELECT 11 AS o, 'v' AS field, count(*) FILTER (WHERE present)::BIGINT AS present,
    count(*) FILTER (WHERE present AND (TRY_CAST(v AS DECIMAL(28,8)) IS NULL))::BIGINT AS failed
  FROM (SELECT coalesce(json_type(obj, '$.payload.k.v') NOT IN ('NULL'), false) AS present, obj->>'$.payload.k.v' AS v FROM objs)
UNION ALL
SELECT 12 AS o, 'q' AS field, count(*) FILTER (WHERE present)::BIGINT AS present,
    count(*) FILTER (WHERE present AND (TRY_CAST(v AS DECIMAL(28,8)) IS NULL))::BIGINT AS failed
  FROM (SELECT coalesce(json_type(obj, '$.payload.k.q') NOT IN ('NULL'), false) AS present, obj->>'$.payload.k.q' AS v FROM objs)
UNION ALL
SELECT 13 AS o, 'V' AS field, count(*) FILTER (WHERE present)::BIGINT AS present,
    count(*) FILTER (WHERE present AND (TRY_CAST(v AS DECIMAL(28,8)) IS NULL))::BIGINT AS failed
  FROM (SELECT coalesce(json_type(obj, '$.payload.k.V') NOT IN ('NULL'), false) AS present, obj->>'$.payload.k.V' AS v FROM objs)
UNION ALL
SELECT 14 AS o, 'Q' AS field, count(*) FILTER (WHERE present)::BIGINT AS present,
    count(*) FILTER (WHERE present AND (TRY_CAST(v AS DECIMAL(28,8)) IS NULL))::BIGINT AS failed
  FROM (SELECT coalesce(json_type(obj, '$.payload.k.Q') NOT IN ('NULL'), false) AS present, obj->>'$.payload.k.Q' AS v FROM objs)
) ORDER BY o
