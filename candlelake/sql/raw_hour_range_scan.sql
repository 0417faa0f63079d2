WITH lo AS (SELECT min(epoch_ms(strptime(date, '%Y-%m-%d')) + TRY_CAST(hour AS INT) * 3600000) AS s FROM raw_kline_lines)
SELECT value, file_name, symbol, date, hour FROM raw_kline_lines
WHERE symbol IN ('ORBUSDK', 'UNKNOWN')
  AND epoch_ms(strptime(date, '%Y-%m-%d')) + TRY_CAST(hour AS INT) * 3600000 >= (SELECT s FROM lo)
  AND epoch_ms(strptime(date, '%Y-%m-%d')) + TRY_CAST(hour AS INT) * 3600000 < (SELECT s FROM lo) + 3 * 3600000
