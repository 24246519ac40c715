WITH changes AS (
  SELECT region_id, period_end::DATE AS valid_from, min(region_name) AS lowest_name
  FROM market_lake
  WHERE region_id IS NOT NULL AND region_name IS NOT NULL AND period_end IS NOT NULL
  GROUP BY region_id, valid_from
  QUALIFY lowest_name
    IS DISTINCT FROM lag(lowest_name) OVER (PARTITION BY region_id ORDER BY valid_from)
)
SELECT
  region_id,
  (row_number() OVER in_time)::INTEGER AS version_no,
  lowest_name AS region_name,
  valid_from,
  lead(valid_from) OVER in_time AS valid_to,
  valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY region_id ORDER BY valid_from)
