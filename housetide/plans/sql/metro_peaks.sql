SELECT
  period_begin, period_end, state_name, region_type, region_name, duration,
  max(median_sale_price) AS max_median_sale_price,
  max(adj_avg_homes_sold) AS max_avg_homes_sold,
  max(active_listings) AS max_active_listings,
  max(100 * pct_active_listings_with_price_drops) AS max_active_listings_with_price_drops
FROM labelled_facts
WHERE region_type = 'metro'
GROUP BY ALL
