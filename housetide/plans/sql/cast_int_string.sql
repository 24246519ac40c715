SELECT
  region_type, region_type_id, region_name, region_id, duration,
  active_listings, off_market_in_two_weeks
FROM staged_market
