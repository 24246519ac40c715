WITH changes AS (
  SELECT *
  FROM delivered_figures
  QUALIFY (price, listings) IS DISTINCT FROM lag((price, listings)) OVER (
    PARTITION BY period_begin, period_end, region_id, duration ORDER BY delivered_at
  )
)
SELECT
  period_begin, period_end, region_id, duration,
  (row_number() OVER in_time)::INTEGER AS version_no,
  price,
  listings,
  delivered_at AS valid_from,
  lead(delivered_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (
  PARTITION BY period_begin, period_end, region_id, duration ORDER BY delivered_at
)
