WITH weighted AS (
  SELECT
    *,
    if(median_sale_price > 0 AND adj_avg_homes_sold > 0, adj_avg_homes_sold::DOUBLE, NULL) AS sold
  FROM metro_weeks
)
SELECT
  period_year,
  CASE grouping(region, division, state_name)
    WHEN 0 THEN 'state' WHEN 1 THEN 'division' WHEN 3 THEN 'region' ELSE 'nation' END AS geo_level,
  region,
  division,
  state_name,
  count(*) AS row_count,
  avg(median_sale_price) AS mean_price,
  sum(sold) AS homes_sold,
  sum(median_sale_price * sold) / sum(sold) AS weighted_price
FROM weighted
GROUP BY period_year, ROLLUP (region, division, state_name)
