-- Casting through text starts from a double's shortest spelling; NaN and infinities become null.
SELECT
  period_begin, period_end, region_type, region_type_id, region_name, region_id, duration,
  active_listings,
  TRY_CAST(
    COLUMNS(lambda name: name SIMILAR TO '(pct|adj|avg|median|age|weeks)_.*'
      AND name NOT LIKE '%yoy')::VARCHAR AS DECIMAL(38, 9)),
  off_market_in_two_weeks,
  TRY_CAST(COLUMNS('.*_yoy')::VARCHAR AS DECIMAL(38, 9)),
  last_updated
FROM rename_columns
