WITH twins AS (
  SELECT region_id, period_begin, COLUMNS('_yoy$')
  FROM (SELECT 1) AS at_least_one_row
  LEFT JOIN market_lake ON duration = '1 weeks'
), figures AS (
  SELECT region_id, period_begin, twin[:-5] AS metric_name, figure
  FROM twins UNPIVOT INCLUDE NULLS (figure FOR twin IN (COLUMNS('_yoy$')))
), changes AS (
  SELECT metric_name, region_id, date_trunc('week', period_begin)::DATE AS monday, max(figure) AS x
  FROM figures
  WHERE isfinite(figure) AND region_id IS NOT NULL AND period_begin IS NOT NULL
  GROUP BY ALL
), pairs AS (
  SELECT early.metric_name, (late.monday - early.monday) // 7 AS lead_weeks, early.x, late.x AS y
  FROM changes AS early
  JOIN changes AS late USING (region_id)
  WHERE late.metric_name = 'median_sale_price' AND late.monday - early.monday BETWEEN 0 AND 52 * 7
), measured AS (
  SELECT
    metric_name,
    lead_weeks,
    count(*) AS pair_count,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
  FROM pairs
  GROUP BY ALL
), every_lead AS (
  SELECT metric_name, unnest(range(53))::INT AS lead_weeks
  FROM (SELECT DISTINCT metric_name FROM figures WHERE metric_name <> 'median_sale_price')
)
SELECT
  metric_name,
  every_lead.lead_weeks,
  coalesce(pair_count, 0) AS pair_count,
  correlation,
  correlation IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY metric_name ORDER BY round(abs(correlation), 9) DESC NULLS LAST, lead_weeks
  ) AS is_strongest
FROM every_lead
LEFT JOIN measured USING (metric_name, lead_weeks)
