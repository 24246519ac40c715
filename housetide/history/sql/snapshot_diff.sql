WITH pairs AS (
  SELECT delivered_at, lag(delivered_at) OVER (ORDER BY delivered_at) AS previous_at
  FROM (SELECT DISTINCT delivered_at FROM market_deliveries)
  QUALIFY previous_at IS NOT NULL
), contents AS (
  SELECT DISTINCT
    delivered_at AS side_at, period_begin, period_end, region_id, duration,
    struct_pack(*COLUMNS(* EXCLUDE (delivered_at, last_updated))) AS figures
  FROM keyed_deliveries
), sizes AS (
  SELECT
    delivered_at, previous_at, period_begin, period_end, region_id, duration,
    count(*) FILTER (side_at = previous_at) AS rows_before,
    count(*) FILTER (side_at = delivered_at) AS rows_after,
    count(DISTINCT figures) AS rows_in_either
  FROM pairs
  JOIN contents ON side_at IN (delivered_at, previous_at)
  GROUP BY ALL
)
SELECT
  delivered_at, previous_at, period_begin, period_end, region_id, duration,
  CASE 0 WHEN rows_before THEN 'added' WHEN rows_after THEN 'dropped' ELSE 'revised' END
    AS change_type,
  rows_before,
  rows_after
FROM sizes
WHERE rows_in_either > least(rows_before, rows_after)
