SELECT state_name, period_begin, count(*) AS report_rows, avg(COLUMNS('^avg_'))
FROM sale_price_weekly
WHERE period_begin IS NOT NULL
GROUP BY state_name, period_begin
