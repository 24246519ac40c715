WITH highest AS (
  SELECT
    region_id,
    duration,
    period_end::DATE AS end_date,
    median_sale_price AS price,
    if(isfinite(median_sale_price_yoy), 1 + median_sale_price_yoy, NULL) AS factor
  FROM market_lake
  WHERE median_sale_price > 0 AND isfinite(median_sale_price)
  QUALIFY row_number() OVER (
    PARTITION BY region_id, duration, end_date ORDER BY price DESC, factor DESC NULLS LAST
  ) = 1
)
SELECT
  later.* EXCLUDE (factor),
  earlier.price AS prior_price,
  later.price / earlier.price AS computed_factor,
  later.factor AS published_factor,
  round(abs(computed_factor - published_factor), 9) < 0.005 AS agrees
FROM highest AS later
JOIN highest AS earlier USING (region_id, duration)
WHERE earlier.end_date = later.end_date - 364
