SELECT
  period_begin, period_end, region_id, duration, delivered_at,
  max(median_sale_price) FILTER (isfinite(median_sale_price)) AS price,
  max(active_listings)::BIGINT AS listings
FROM keyed_deliveries
GROUP BY ALL
