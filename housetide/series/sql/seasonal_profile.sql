WITH factors AS (
  SELECT *, price / avg(price) OVER same_year AS factor
  FROM weekly_prices
  WINDOW same_year AS (PARTITION BY region_id, year(week_start))
  QUALIFY count(*) OVER same_year >= 40
)
SELECT
  region_id,
  month(week_start)::INTEGER AS month_no,
  avg(factor) AS seasonal_factor,
  count(*) AS week_count,
  count(DISTINCT year(week_start)) AS year_count
FROM factors
GROUP BY ALL
