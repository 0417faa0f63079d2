WITH w AS (
  SELECT *, CASE WHEN regexp_full_match("interval", '[0-9]{1,9}[mhd]') AND TRY_CAST(left("interval", -1) AS BIGINT) > 0
                 THEN TRY_CAST(left("interval", -1) AS BIGINT) * CASE right("interval", 1) WHEN 'm' THEN 60000 WHEN 'h' THEN 3600000 ELSE 86400000 END END AS width
  FROM bronze_klines
), r AS (
  SELECT
    (symbol IS NOT NULL AND "interval" IS NOT NULL AND kline_start_time_ms IS NOT NULL AND kline_close_time_ms IS NOT NULL
     AND open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL AND close_price IS NOT NULL
     AND base_volume IS NOT NULL AND quote_volume IS NOT NULL) AS required,
    CASE WHEN open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL AND close_price IS NOT NULL
         THEN open_price > 0 AND high_price > 0 AND low_price > 0 AND close_price > 0 END AS positive_prices,
    CASE WHEN open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL AND close_price IS NOT NULL
         THEN low_price <= open_price AND open_price <= high_price AND low_price <= close_price AND close_price <= high_price END AS price_bounds,
    CASE WHEN base_volume IS NOT NULL AND quote_volume IS NOT NULL AND taker_buy_base_volume IS NOT NULL AND taker_buy_quote_volume IS NOT NULL
         THEN base_volume >= 0 AND quote_volume >= 0 AND taker_buy_base_volume >= 0 AND taker_buy_quote_volume >= 0 END AS non_negative_volumes,
    CASE WHEN base_volume IS NOT NULL AND quote_volume IS NOT NULL AND taker_buy_base_volume IS NOT NULL AND taker_buy_quote_volume IS NOT NULL
         THEN taker_buy_base_volume <= base_volume AND taker_buy_quote_volume <= quote_volume END AS taker_within_total,
    CASE WHEN kline_start_time_ms IS NOT NULL AND "interval" IS NOT NULL
         THEN coalesce(kline_start_time_ms % width = 0, false) END AS aligned_start,
    CASE WHEN kline_start_time_ms IS NOT NULL AND kline_close_time_ms IS NOT NULL AND "interval" IS NOT NULL
         THEN coalesce(kline_close_time_ms = kline_start_time_ms + width - 1, false) END AS close_matches
  FROM w
)
SELECT rule, checked_rows::BIGINT AS checked_rows, failed_rows::BIGINT AS failed_rows FROM (
  SELECT 1 AS o, 'required' AS rule, count(required) AS checked_rows, count(*) FILTER (WHERE NOT required) AS failed_rows FROM r
  UNION ALL SELECT 2, 'positive_prices', count(positive_prices), count(*) FILTER (WHERE NOT positive_prices) FROM r
  UNION ALL SELECT 3, 'price_bounds', count(price_bounds), count(*) FILTER (WHERE NOT price_bounds) FROM r
  UNION ALL SELECT 4, 'non_negative_volumes', count(non_negative_volumes), count(*) FILTER (WHERE NOT non_negative_volumes) FROM r
  UNION ALL SELECT 5, 'taker_within_total', count(taker_within_total), count(*) FILTER (WHERE NOT taker_within_total) FROM r
  UNION ALL SELECT 6, 'aligned_start', count(aligned_start), count(*) FILTER (WHERE NOT aligned_start) FROM r
  UNION ALL SELECT 7, 'close_matches', count(close_matches), count(*) FILTER (WHERE NOT close_matches) FROM r
) ORDER BY o
