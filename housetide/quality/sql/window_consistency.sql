WITH keyed AS (
  SELECT
    period_begin, period_end, region_id, duration,
    max(adjusted_average_homes_sold) AS reported_sales
  FROM market_lake
  WHERE isfinite(adjusted_average_homes_sold)
    AND period_begin IS NOT NULL AND period_end IS NOT NULL AND region_id IS NOT NULL
  GROUP BY ALL
)
SELECT
  span.*,
  count(part.reported_sales) AS weeks_found,
  avg(part.reported_sales) AS weekly_mean,
  CASE WHEN span.duration = weeks_found || ' weeks'
    THEN round(abs(span.reported_sales - weekly_mean), 6) < 0.1 END AS agrees
FROM keyed AS span
LEFT JOIN keyed AS part
  ON part.region_id = span.region_id AND part.duration = '1 weeks'
  AND part.period_begin BETWEEN span.period_begin AND span.period_end
  AND part.period_end BETWEEN span.period_begin AND span.period_end
WHERE span.duration IN ('4 weeks', '12 weeks')
GROUP BY 1, 2, 3, 4, 5
