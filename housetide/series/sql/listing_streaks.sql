WITH weekly AS (
  SELECT
    region_id,
    date_trunc('week', period_begin)::DATE AS monday,
    max(active_listings)::BIGINT AS listings
  FROM market_lake
  WHERE duration = '1 weeks' AND region_id IS NOT NULL AND period_begin IS NOT NULL
    AND active_listings >= 0
  GROUP BY ALL
), steps AS (
  SELECT
    *,
    lag(listings) OVER in_time AS earlier,
    if(lag(monday) OVER in_time = monday - 7, sign(listings - earlier), 0) AS slope
  FROM weekly
  WINDOW in_time AS (PARTITION BY region_id ORDER BY monday)
), turns AS (
  SELECT *, slope != lag(slope) OVER (PARTITION BY region_id ORDER BY monday) AS has_turned
  FROM steps
), runs AS (
  SELECT *, count_if(has_turned) OVER (PARTITION BY region_id ORDER BY monday) AS run_no
  FROM turns
)
SELECT
  region_id,
  min(monday) - 7 AS start_week,
  max(monday) AS end_week,
  if(slope > 0, 'rising', 'shrinking') AS direction,
  count(*) AS step_count,
  arg_min(earlier, monday) AS start_listings,
  arg_max(listings, monday) AS end_listings
FROM runs
WHERE slope != 0
GROUP BY region_id, run_no, slope
HAVING step_count >= 4
