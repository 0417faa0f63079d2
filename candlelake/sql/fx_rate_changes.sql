WITH daily AS (
  SELECT currency_pair, rate_date, avg(rate)::DOUBLE AS rate
  FROM fx_rates WHERE rate IS NOT NULL
  GROUP BY currency_pair, rate_date
), prev AS (
  SELECT *, lag(rate_date) OVER w AS prev_date, lag(rate) OVER w AS prev_rate
  FROM daily WINDOW w AS (PARTITION BY currency_pair ORDER BY rate_date)
)
SELECT currency_pair, rate_date, rate, prev_date,
       rate - prev_rate AS change,
       CASE WHEN prev_rate <> 0 THEN (rate - prev_rate) / prev_rate END AS pct_change
FROM prev
