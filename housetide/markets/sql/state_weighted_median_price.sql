WITH running AS (
  SELECT
    *,
    2 * sum(adj_avg_homes_sold) OVER (same_year ORDER BY median_sale_price)
      >= sum(adj_avg_homes_sold) OVER same_year AS reaches_half
  FROM metro_weeks
  WHERE state_name IS NOT NULL AND median_sale_price > 0 AND adj_avg_homes_sold > 0
  WINDOW same_year AS (PARTITION BY state_name, period_year)
)
SELECT
  state_name,
  period_year,
  count(*) AS row_count,
  sum(adj_avg_homes_sold)::DOUBLE AS homes_sold,
  (min(median_sale_price) FILTER (reaches_half))::DOUBLE AS weighted_median
FROM running
GROUP BY ALL
