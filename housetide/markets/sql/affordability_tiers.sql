WITH tiered AS (
  SELECT
    state_name,
    region_name,
    year(period_begin)::INTEGER AS period_year,
    median(avg_median_sale_price) AS typical_price,
    rank() OVER (PARTITION BY period_year ORDER BY typical_price) - 1 AS cheaper_metros,
    (1 + 5 * cheaper_metros // count(*) OVER (PARTITION BY period_year))::INTEGER AS tier
  FROM sale_price_weekly
  WHERE state_name IS NOT NULL AND region_name IS NOT NULL AND period_begin IS NOT NULL
    AND avg_median_sale_price > 0
  GROUP BY state_name, region_name, period_year
)
SELECT later.*, earlier.tier AS previous_tier
FROM tiered AS later
LEFT JOIN tiered AS earlier
  ON earlier.state_name = later.state_name AND earlier.region_name = later.region_name
  AND earlier.period_year = later.period_year - 1
