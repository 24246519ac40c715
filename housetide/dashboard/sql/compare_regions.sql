WITH charted AS (
  SELECT
    *,
    CASE measure_name
      WHEN 'avg_median_sale_price' THEN avg_median_sale_price
      WHEN 'avg_median_sale_ppsf' THEN avg_median_sale_ppsf
      WHEN 'avg_active_listings' THEN avg_active_listings
      WHEN 'avg_active_listings_with_price_drops' THEN avg_active_listings_with_price_drops
      WHEN 'avg_median_days_on_market' THEN avg_median_days_on_market
      WHEN 'avg_homes_sold' THEN avg_homes_sold
    END AS figure
  FROM drill_down
  JOIN dashboard_filters USING (filter_id)
  WHERE len(region_names) >= 2
    AND period_begin IS NOT NULL
    AND list_contains(region_names[1:3], region_name)
)
SELECT
  filter_id,
  period_begin,
  measure_name,
  avg(figure) FILTER (region_name = region_names[1]) AS value_1,
  avg(figure) FILTER (region_name = region_names[2]) AS value_2,
  avg(figure) FILTER (region_name = region_names[3]) AS value_3
FROM charted
GROUP BY ALL
