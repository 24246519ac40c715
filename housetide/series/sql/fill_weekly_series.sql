WITH gaps AS (
  SELECT
    *,
    (lead(week_start) OVER in_time - week_start) // 7 AS steps,
    lead(price) OVER in_time AS next_price
  FROM weekly_prices
  WINDOW in_time AS (PARTITION BY region_id ORDER BY week_start)
  QUALIFY steps BETWEEN 2 AND 14
)
SELECT *, false AS is_filled FROM weekly_prices
UNION ALL
SELECT
  region_id,
  week_start + 7 * step::INTEGER,
  (price * (steps - step) + next_price * step) / steps,
  true
FROM (SELECT *, unnest(range(1, steps)) AS step FROM gaps)
