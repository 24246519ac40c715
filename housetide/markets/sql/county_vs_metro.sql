SELECT
  state_name,
  period_begin,
  count(*) FILTER (region_type = 'county') AS county_rows,
  count(*) FILTER (region_type = 'metro') AS metro_rows,
  avg(median_sale_price) FILTER (region_type = 'county') AS county_price,
  avg(median_sale_price) FILTER (region_type = 'metro') AS metro_price,
  sum(if(region_type = 'county', active_listings, 0))::BIGINT AS county_listings,
  sum(if(region_type = 'metro', active_listings, 0))::BIGINT AS metro_listings,
  county_price / nullif(metro_price, 0) AS price_factor
FROM cleaned_market
WHERE duration = '1 weeks' AND region_type IN ('county', 'metro')
  AND state_name IS NOT NULL AND period_begin IS NOT NULL
GROUP BY state_name, period_begin
