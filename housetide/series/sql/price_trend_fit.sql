WITH points AS (
  SELECT region_id, ln(price) AS y, (week_start - DATE '2020-01-01') / 365.25 AS x
  FROM weekly_prices
), fits AS (
  SELECT region_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS base, avg(y) AS centre
  FROM points
  GROUP BY ALL
  HAVING count(*) >= 26
)
SELECT
  region_id,
  count(*) AS week_count,
  exp(slope) AS annual_factor,
  exp(base + slope * max(x)) AS fitted_price,
  if(min(y) < max(y), sum((y - base - slope * x) ** 2) / sum((y - centre) ** 2), NULL)
    AS unexplained_share
FROM points
JOIN fits USING (region_id)
GROUP BY region_id, slope, base
