WITH offered AS (
  SELECT
    year(period_begin)::INTEGER AS period_year,
    count(*) AS rows_in,
    count(*) FILTER (active_listings IS NULL) AS no_listings,
    count(active_listings) FILTER (coalesce(region_name, '') NOT LIKE '%,%') AS no_state
  FROM market_lake
  GROUP BY ALL
), cleaned AS (
  SELECT year(period_begin) AS kept_year, count(*) AS kept, count(state_name) AS located
  FROM cleaned_market
  GROUP BY ALL
)
SELECT
  offered.*,
  rows_in - no_listings - no_state - coalesce(kept, 0) AS duplicates,
  coalesce(kept, 0) AS rows_kept,
  coalesce(kept - located, 0) AS kept_unknown_state
FROM offered
LEFT JOIN cleaned ON period_year IS NOT DISTINCT FROM kept_year
