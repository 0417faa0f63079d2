WITH fm AS (
  SELECT *, CASE WHEN json_valid(message) THEN message END AS jv FROM feed_messages
), fo AS (
  SELECT *, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS obj FROM fm
), ff AS (
  SELECT recv_time AS ingestion_time, 'kestrelx' AS source_system, stream, obj->>'$.e' AS event_type, TRY_CAST(obj->>'$.E' AS BIGINT) AS event_time_ms,
    TRY_CAST(obj->>'$.k.t' AS BIGINT) AS kline_start_time_ms, TRY_CAST(obj->>'$.k.T' AS BIGINT) AS kline_close_time_ms, obj->>'$.k.i' AS "interval",
    TRY_CAST(obj->>'$.k.o' AS DECIMAL(20,8)) AS open_price, TRY_CAST(obj->>'$.k.h' AS DECIMAL(20,8)) AS high_price,
    TRY_CAST(obj->>'$.k.l' AS DECIMAL(20,8)) AS low_price, TRY_CAST(obj->>'$.k.c' AS DECIMAL(20,8)) AS close_price,
    TRY_CAST(obj->>'$.k.v' AS DECIMAL(28,8)) AS base_volume, TRY_CAST(obj->>'$.k.q' AS DECIMAL(28,8)) AS quote_volume,
    TRY_CAST(obj->>'$.k.n' AS BIGINT) AS trade_count, CASE lower(trim(obj->>'$.k.x')) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_closed,
    TRY_CAST(obj->>'$.k.f' AS BIGINT) AS first_trade_id, TRY_CAST(obj->>'$.k.L' AS BIGINT) AS last_trade_id,
    TRY_CAST(obj->>'$.k.V' AS DECIMAL(28,8)) AS taker_buy_base_volume, TRY_CAST(obj->>'$.k.Q' AS DECIMAL(28,8)) AS taker_buy_quote_volume,
    obj->>'$.s' AS symbol
  FROM fo WHERE obj IS NOT NULL AND json_type(obj, '$.k') = 'OBJECT'
), fb AS (
  SELECT ingestion_time, source_system, stream, event_type, event_time_ms,
    CASE WHEN event_time_ms IS NOT NULL THEN make_timestamptz((event_time_ms // 1000) * 1000000) END AS event_time,
    kline_start_time_ms, CASE WHEN kline_start_time_ms IS NOT NULL THEN make_timestamptz((kline_start_time_ms // 1000) * 1000000) END AS kline_start_time,
    kline_close_time_ms, CASE WHEN kline_close_time_ms IS NOT NULL THEN make_timestamptz((kline_close_time_ms // 1000) * 1000000) END AS kline_close_time,
    "interval", open_price, high_price, low_price, close_price, base_volume, quote_volume, trade_count, is_closed,
    first_trade_id, last_trade_id, taker_buy_base_volume, taker_buy_quote_volume, symbol,
    strftime(make_timestamp(kline_start_time_ms * 1000), '%Y-%m-%d') AS date, strftime(make_timestamp(kline_start_time_ms * 1000), '%H') AS hour
  FROM ff
), silver AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, "interval", kline_start_time_ms
      ORDER BY event_time_ms DESC NULLS LAST, last_trade_id DESC NULLS LAST, ingestion_time DESC NULLS LAST,
               "ingestion_time" DESC NULLS LAST, "source_system" DESC NULLS LAST, "stream" DESC NULLS LAST, "event_type" DESC NULLS LAST, "event_time_ms" DESC NULLS LAST, "event_time" DESC NULLS LAST, "kline_start_time_ms" DESC NULLS LAST, "kline_start_time" DESC NULLS LAST, "kline_close_time_ms" DESC NULLS LAST, "kline_close_time" DESC NULLS LAST, "interval" DESC NULLS LAST, "open_price" DESC NULLS LAST, "high_price" DESC NULLS LAST, "low_price" DESC NULLS LAST, "close_price" DESC NULLS LAST, "base_volume" DESC NULLS LAST, "quote_volume" DESC NULLS LAST, "trade_count" DESC NULLS LAST, "is_closed" DESC NULLS LAST, "first_trade_id" DESC NULLS LAST, "last_trade_id" DESC NULLS LAST, "taker_buy_base_volume" DESC NULLS LAST, "taker_buy_quote_volume" DESC NULLS LAST, "symbol" DESC NULLS LAST, "date" DESC NULLS LAST, "hour" DESC NULLS LAST) AS rn
    FROM fb
    WHERE is_closed AND symbol IS NOT NULL AND "interval" IS NOT NULL AND kline_start_time_ms IS NOT NULL
  ) WHERE rn = 1),
c AS (SELECT *, kline_start_time_ms - kline_start_time_ms % 300000 AS ws FROM silver WHERE "interval" = '1m')
SELECT symbol, make_timestamptz(ws * 1000) AS window_start, ws AS window_start_ms,
  arg_min_null(open_price, kline_start_time_ms) AS open, max(high_price) AS high, min(low_price) AS low, arg_max_null(close_price, kline_start_time_ms) AS close,
  sum(base_volume)::DECIMAL(38,8) AS base_volume, sum(quote_volume)::DECIMAL(38,8) AS quote_volume, sum(trade_count)::BIGINT AS trade_count,
  CASE WHEN sum(base_volume) <> 0 THEN sum(quote_volume)::DOUBLE / sum(base_volume)::DOUBLE END AS vwap, count(*)::BIGINT AS candle_count
FROM c GROUP BY symbol, ws
