SELECT
  period_begin, period_end, region_id, duration, price, listings,
  min(delivered_at) OVER same_key AS first_delivered_at,
  max(delivered_at) OVER same_key AS last_delivered_at
FROM delivered_figures
WINDOW same_key AS (PARTITION BY period_begin, period_end, region_id, duration)
QUALIFY delivered_at = last_delivered_at
