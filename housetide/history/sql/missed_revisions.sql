SELECT
  period_begin, period_end, region_id, duration,
  max(median_sale_price) AS stored_price,
  arg_max(price, delivered_at) AS current_price,
  max(delivered_at) AS delivered_at,
  current_price / stored_price AS price_factor
FROM market_lake
JOIN delivered_prices USING (period_begin, period_end, region_id, duration)
WHERE median_sale_price > 0 AND isfinite(median_sale_price)
GROUP BY period_begin, period_end, region_id, duration
HAVING current_price != stored_price
