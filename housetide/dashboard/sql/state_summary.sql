SELECT
  state_name,
  count(*) AS report_rows,
  count(DISTINCT region_name) AS metro_count,
  avg(COLUMNS('^avg_'))
FROM sale_price_weekly
GROUP BY state_name
