SELECT * FROM supplied_klines
UNION ALL
SELECT b.* FROM bronze_klines b
WHERE NOT EXISTS (
  SELECT 1 FROM supplied_klines s
  WHERE s.symbol IS NOT DISTINCT FROM b.symbol AND s.date IS NOT DISTINCT FROM b.date AND s.hour IS NOT DISTINCT FROM b.hour
)
