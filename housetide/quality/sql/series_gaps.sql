WITH present AS (
  SELECT DISTINCT region_id, duration, date_trunc('week', period_end)::DATE AS monday
  FROM market_lake
  WHERE region_id IS NOT NULL AND period_end IS NOT NULL
    AND duration IN ('1 weeks', '4 weeks', '12 weeks')
)
SELECT
  region_id,
  duration,
  monday + 7 AS first_missing,
  lead(monday) OVER (PARTITION BY region_id, duration ORDER BY monday) - 7 AS last_missing,
  ((last_missing - monday) // 7)::INTEGER AS missing_weeks
FROM present
QUALIFY missing_weeks > 0
