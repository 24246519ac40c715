WITH falls AS (
  SELECT
    region_id,
    max(price) OVER (PARTITION BY region_id ORDER BY week_start) AS peak_price,
    week_start AS trough_week,
    price AS trough_price,
    price / peak_price AS trough_factor
  FROM weekly_prices
), deepest AS (
  SELECT *
  FROM falls
  WHERE trough_factor < 1
  QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY trough_factor, trough_week) = 1
)
SELECT
  region_id,
  min(week_start) FILTER (price = peak_price) AS peak_week,
  peak_price,
  trough_week,
  trough_price,
  trough_factor,
  min(week_start) FILTER (week_start > trough_week AND price >= peak_price) AS recovery_week
FROM deepest
JOIN weekly_prices USING (region_id)
GROUP BY ALL
