SELECT currency_pair, count(*)::BIGINT AS record_count, avg(rate)::DOUBLE AS avg_rate
FROM fx_rates
GROUP BY currency_pair
ORDER BY currency_pair
