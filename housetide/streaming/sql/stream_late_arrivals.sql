WITH first_seen AS (
  SELECT min(delivered_at) AS first_at, first_at::DATE - period_end::DATE AS delay
  FROM keyed_deliveries
  ANTI JOIN market_lake USING (period_begin, period_end, region_id, duration)
  GROUP BY period_begin, period_end, region_id, duration
)
SELECT
  first_at AS delivered_at,
  CASE WHEN delay <= 7 THEN 'on_time' WHEN delay <= 56 THEN 'late' ELSE 'backfill' END AS lateness,
  count(*) AS new_keys,
  max(delay)::INTEGER AS max_delay_days
FROM first_seen
GROUP BY ALL
