SELECT
  period_begin, period_end, region_id, duration,
  pct_active_listings_with_price_drops AS share,
  100 * pct_active_listings_with_price_drops AS percentage
FROM staged_market
