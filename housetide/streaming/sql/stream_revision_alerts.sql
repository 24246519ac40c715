SELECT
  period_begin, period_end, region_id, duration, delivered_at,
  lag(delivered_at) OVER in_time AS previous_at,
  price,
  lag(price) OVER in_time AS previous_price,
  price / previous_price AS price_factor
FROM delivered_prices
WINDOW in_time AS (
  PARTITION BY period_begin, period_end, region_id, duration ORDER BY delivered_at
)
QUALIFY 50 * abs(price - previous_price) > previous_price
