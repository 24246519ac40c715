SELECT rank_no, leader.state_name, leader.region_name, period_begin, avg(COLUMNS('^avg_'))
FROM top_regions AS leader
JOIN sale_price_weekly AS report
  ON report.region_name = leader.region_name
  AND report.state_name IS NOT DISTINCT FROM leader.state_name
WHERE measure_name = 'avg_median_sale_price' AND period_begin IS NOT NULL
GROUP BY ALL
