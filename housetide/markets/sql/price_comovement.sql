WITH weekly AS (
  SELECT
    state_name,
    region_id,
    date_trunc('week', period_begin)::DATE AS monday,
    max(median_sale_price)::DOUBLE AS price
  FROM metro_weeks
  WHERE median_sale_price > 0
  GROUP BY ALL
), moves AS (
  SELECT state_name, region_id, later.monday, ln(later.price / earlier.price) AS change
  FROM weekly AS later
  JOIN weekly AS earlier USING (state_name, region_id)
  WHERE earlier.monday = later.monday - 7
)
SELECT
  state_name,
  own.region_id,
  other.region_id AS partner_id,
  corr(own.change, other.change) AS correlation,
  count(*) AS common_weeks
FROM moves AS own
JOIN moves AS other USING (state_name, monday)
WHERE own.region_id != other.region_id
GROUP BY 1, 2, 3
HAVING common_weeks >= 26
  AND min(own.change) < max(own.change) AND min(other.change) < max(other.change)
QUALIFY row_number() OVER (
  PARTITION BY state_name, own.region_id ORDER BY round(correlation, 9) DESC, partner_id
) = 1
