WITH monthly AS (
  SELECT
    state_name,
    region_id,
    date_trunc('month', period_begin)::DATE AS period_month,
    avg(median_sale_price) AS price
  FROM metro_weeks
  WHERE state_name IS NOT NULL AND region_id IS NOT NULL AND median_sale_price > 0
  GROUP BY ALL
), links AS (
  SELECT
    later.state_name,
    later.period_month,
    count(earlier.price) AS matched_regions,
    coalesce(exp(avg(ln(later.price / earlier.price))), 1) AS link_factor
  FROM monthly AS later
  LEFT JOIN monthly AS earlier
    ON earlier.state_name = later.state_name AND earlier.region_id = later.region_id
    AND earlier.period_month = later.period_month - INTERVAL 1 MONTH
  GROUP BY ALL
)
SELECT
  *, 100 * product(link_factor) OVER (PARTITION BY state_name ORDER BY period_month) AS price_index
FROM links
