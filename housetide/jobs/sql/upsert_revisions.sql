SELECT *, NULL::TIMESTAMP AS delivered_at
FROM first_loaded
ANTI JOIN keyed_deliveries USING (period_begin, period_end, region_id, duration)
UNION ALL BY NAME
SELECT DISTINCT *
FROM keyed_deliveries
QUALIFY delivered_at
  = max(delivered_at) OVER (PARTITION BY period_begin, period_end, region_id, duration)
