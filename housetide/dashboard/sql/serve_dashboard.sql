WITH members AS (
  SELECT 'states' AS panel, * REPLACE (NULL AS region_name, NULL AS period_begin)
  FROM drill_down
  WHERE state_name IS NOT NULL
  UNION ALL
  SELECT 'metros', * REPLACE (NULL AS period_begin)
  FROM drill_down
  WHERE region_name IS NOT NULL
  UNION ALL
  SELECT 'trend', *
  FROM drill_down
  WHERE region_name IS NOT NULL AND period_begin IS NOT NULL
), means AS (
  SELECT
    filter_id,
    panel,
    state_name,
    region_name,
    period_begin,
    avg(avg_median_sale_price) AS avg_median_sale_price,
    avg(avg_median_sale_ppsf) AS avg_median_sale_ppsf,
    avg(avg_active_listings) AS avg_active_listings,
    avg(avg_active_listings_with_price_drops) AS avg_active_listings_with_price_drops,
    avg(avg_median_days_on_market) AS avg_median_days_on_market,
    avg(avg_homes_sold) AS avg_homes_sold
  FROM members
  GROUP BY ALL
)
SELECT
  *,
  if(panel = 'trend' OR avg_median_sale_price IS NULL, NULL,
    rank() OVER (peers ORDER BY round(avg_median_sale_price, 4) DESC))::INT AS price_rank,
  if(panel = 'trend' OR avg_median_sale_ppsf IS NULL, NULL,
    rank() OVER (peers ORDER BY round(avg_median_sale_ppsf, 4) DESC))::INT AS ppsf_rank,
  if(panel = 'trend' OR avg_homes_sold IS NULL, NULL,
    rank() OVER (peers ORDER BY round(avg_homes_sold, 4) DESC))::INT AS sold_rank,
  if(panel = 'trend' OR avg_active_listings IS NULL, NULL,
    rank() OVER (peers ORDER BY round(avg_active_listings, 4) DESC))::INT AS listings_rank,
  if(panel = 'trend' OR avg_median_days_on_market IS NULL, NULL,
    rank() OVER (peers ORDER BY round(avg_median_days_on_market, 4) DESC))::INT AS days_rank
FROM means
WINDOW peers AS (PARTITION BY filter_id, panel)
