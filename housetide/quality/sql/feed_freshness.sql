SELECT
  region_id,
  duration,
  max(period_end)::DATE AS latest_end,
  max(last_updated) AS latest_updated,
  (max(latest_end) OVER () - latest_end)::INTEGER AS days_behind,
  days_behind > 14 AS is_stale
FROM market_lake
WHERE region_id IS NOT NULL AND period_end IS NOT NULL
  AND duration IN ('1 weeks', '4 weeks', '12 weeks')
GROUP BY region_id, duration
