WITH repeats AS (
  SELECT
    floor((delivered_at::DATE - period_end::DATE) / 7)::BIGINT AS weeks_old,
    abs(price / lag(price) OVER in_time - 1) AS change
  FROM delivered_prices
  WINDOW in_time AS (
    PARTITION BY period_begin, period_end, region_id, duration ORDER BY delivered_at
  )
  QUALIFY change IS NOT NULL
)
SELECT
  weeks_old,
  count(*) AS repeated_prices,
  count(*) FILTER (change > 0) AS revised_prices,
  avg(change) FILTER (change > 0) AS mean_change,
  max(change) FILTER (change > 0) AS largest_change
FROM repeats
GROUP BY ALL
