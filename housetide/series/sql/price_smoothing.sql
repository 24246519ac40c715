WITH RECURSIVE numbered AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY week_start) AS step
  FROM weekly_prices
), smoothed AS (
  SELECT *, price AS smoothed_price, 0::DOUBLE AS trend FROM numbered WHERE step = 1
  UNION ALL
  SELECT
    later.*,
    0.3 * later.price + 0.7 * (smoothed_price + trend) AS new_level,
    0.1 * (new_level - smoothed_price) + 0.9 * trend
  FROM smoothed
  JOIN numbered AS later ON later.region_id = smoothed.region_id AND later.step = smoothed.step + 1
)
SELECT region_id, week_start, price, smoothed_price, smoothed_price + trend AS next_price
FROM smoothed
