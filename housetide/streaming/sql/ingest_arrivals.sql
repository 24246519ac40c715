SELECT *
FROM anti_join_new_rows
QUALIFY delivered_at
  = min(delivered_at) OVER (PARTITION BY period_begin, period_end, region_id, duration)
