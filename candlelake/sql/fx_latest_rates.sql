WITH daily AS (
  SELECT currency_pair, rate_date, avg(rate)::DOUBLE AS rate, count(*)::BIGINT AS observations
  FROM fx_rates WHERE rate IS NOT NULL
  GROUP BY currency_pair, rate_date
)
SELECT currency_pair, rate_date, rate, observations
FROM daily
QUALIFY row_number() OVER (PARTITION BY currency_pair ORDER BY rate_date DESC) = 1
