WITH lines AS (
  SELECT *, coalesce(json_valid(value), false) AS ok FROM raw_kline_lines
), parsed AS (
  SELECT file_name, symbol AS landing_symbol, date AS landing_date, hour AS landing_hour, value,
    CASE WHEN ok THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj,
    CASE WHEN ok THEN json_type(value, '$.payload') END AS payload_type,
    CASE WHEN ok THEN json_type(value, '$.payload.k') END AS kline_type,
    CASE WHEN ok THEN value->>'$.ingestion_time' END AS it,
    CASE WHEN ok THEN value->>'$.source_system' END AS src,
    CASE WHEN ok AND json_type(value, '$.stream') = 'VARCHAR' THEN value->>'$.stream' END AS stm,
    CASE WHEN ok AND json_type(value, '$.payload') = 'OBJECT' THEN value->>'$.payload.e' END AS p_event_type,
    CASE WHEN ok AND json_type(value, '$.payload') = 'OBJECT' THEN value->>'$.payload.E' END AS p_event_ms,
    CASE WHEN ok AND json_type(value, '$.payload') = 'OBJECT' THEN value->>'$.payload.s' END AS ps,
    CASE WHEN ok AND json_type(value, '$.payload.k') = 'OBJECT' THEN value->'$.payload.k' END AS k
  FROM lines
), typed AS (
  SELECT file_name, landing_symbol, landing_date, landing_hour, value,
    CASE WHEN NOT is_obj THEN 'invalid_json' WHEN payload_type IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
         WHEN kline_type IS DISTINCT FROM 'OBJECT' THEN 'no_kline' ELSE 'ok' END AS line_status,
    CASE WHEN regexp_full_match(it, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?[+-][0-9]{2}:[0-9]{2}') THEN TRY_CAST(it AS TIMESTAMPTZ) END AS ingestion_time,
    src AS source_system, stm AS stream, p_event_type AS event_type, TRY_CAST(p_event_ms AS BIGINT) AS event_time_ms,
    TRY_CAST(k->>'t' AS BIGINT) AS kline_start_time_ms, TRY_CAST(k->>'T' AS BIGINT) AS kline_close_time_ms,
    k->>'i' AS "interval",
    TRY_CAST(k->>'o' AS DECIMAL(20,8)) AS open_price, TRY_CAST(k->>'h' AS DECIMAL(20,8)) AS high_price,
    TRY_CAST(k->>'l' AS DECIMAL(20,8)) AS low_price, TRY_CAST(k->>'c' AS DECIMAL(20,8)) AS close_price,
    TRY_CAST(k->>'v' AS DECIMAL(28,8)) AS base_volume, TRY_CAST(k->>'q' AS DECIMAL(28,8)) AS quote_volume,
    TRY_CAST(k->>'n' AS BIGINT) AS trade_count,
    CASE lower(trim(k->>'x')) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_closed,
    TRY_CAST(k->>'f' AS BIGINT) AS first_trade_id, TRY_CAST(k->>'L' AS BIGINT) AS last_trade_id,
    TRY_CAST(k->>'V' AS DECIMAL(28,8)) AS taker_buy_base_volume, TRY_CAST(k->>'Q' AS DECIMAL(28,8)) AS taker_buy_quote_volume,
    ps AS symbol
  FROM parsed
), flat AS (
  SELECT file_name, landing_symbol, landing_date, landing_hour, value, line_status,
    ingestion_time, source_system, stream, event_type, event_time_ms,
    CASE WHEN event_time_ms IS NOT NULL THEN make_timestamptz((event_time_ms // 1000) * 1000000) END AS event_time,
    kline_start_time_ms, CASE WHEN kline_start_time_ms IS NOT NULL THEN make_timestamptz((kline_start_time_ms // 1000) * 1000000) END AS kline_start_time,
    kline_close_time_ms, CASE WHEN kline_close_time_ms IS NOT NULL THEN make_timestamptz((kline_close_time_ms // 1000) * 1000000) END AS kline_close_time,
    "interval", open_price, high_price, low_price, close_price, base_volume, quote_volume, trade_count, is_closed,
    first_trade_id, last_trade_id, taker_buy_base_volume, taker_buy_quote_volume, symbol,
    strftime(make_timestamp(kline_start_time_ms * 1000), '%Y-%m-%d') AS date,
    strftime(make_timestamp(kline_start_time_ms * 1000), '%H') AS hour,
    epoch_ms(strptime(landing_date, '%Y-%m-%d')) + TRY_CAST(landing_hour AS INT) * 3600000 AS landing_ms
  FROM typed
), bronze AS (
  SELECT * FROM flat WHERE line_status <> 'invalid_json'
), p0 AS (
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
), plan AS (
  SELECT run_id, CASE WHEN missing THEN 'missing_parameter'
    WHEN epoch_ms(sd) + sh * 3600000 IS NULL OR epoch_ms(ed) + eh * 3600000 IS NULL THEN 'invalid_value'
    WHEN epoch_ms(sd) + sh * 3600000 >= epoch_ms(ed) + eh * 3600000 THEN 'empty_range' ELSE 'ok' END AS status
  FROM p0
), hours AS (
  SELECT run_id, count(*) FILTER (found) AS hours_found, count(*) FILTER (NOT found) AS hours_missing FROM f GROUP BY run_id
), written AS (
  SELECT v.run_id, count(*) AS rows_written, count(DISTINCT (b.symbol, b.date, b.hour)) AS partitions_written
  FROM valid v JOIN bronze b ON b.symbol IS NOT NULL AND b.kline_start_time_ms >= v.s_ms AND b.kline_start_time_ms < v.e_ms
    AND b.landing_ms >= v.s_ms AND b.landing_ms < v.e_ms + 3600000 AND (v.req_symbol IS NULL OR v.req_symbol = b.symbol)
  GROUP BY v.run_id
)
SELECT r.run_id, r.run_name, r.symbol, r."trigger", CASE WHEN status <> 'ok' THEN status WHEN hours_found = 0 THEN 'no_input' ELSE 'loaded' END AS outcome,
  hours_found, hours_missing,
  CASE WHEN hours_found > 0 THEN coalesce(rows_written, 0) ELSE 0 END AS rows_written, CASE WHEN hours_found > 0 THEN coalesce(partitions_written, 0) ELSE 0 END AS partitions_written
FROM run_requests r JOIN plan USING (run_id) LEFT JOIN hours USING (run_id) LEFT JOIN written USING (run_id)
