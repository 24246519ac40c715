SELECT
  period_begin, period_end, region_type, region_name, state_name, duration, active_listings,
  region_id, last_updated
FROM cleaned_market
