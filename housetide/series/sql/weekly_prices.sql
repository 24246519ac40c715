SELECT
  region_id, date_trunc('week', period_begin)::DATE AS week_start, max(median_sale_price) AS price
FROM market_lake
WHERE duration = '1 weeks' AND region_id IS NOT NULL AND period_begin IS NOT NULL
  AND median_sale_price > 0 AND isfinite(median_sale_price)
GROUP BY ALL
