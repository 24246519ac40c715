SELECT * EXCLUDE (
  region_type, region_type_id, region_name, active_listings, off_market_in_two_weeks, last_updated
)
FROM staged_market
