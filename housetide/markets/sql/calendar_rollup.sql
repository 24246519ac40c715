SELECT
  grain,
  date_trunc(grain, period_begin)::DATE AS period_start,
  state_name,
  region_name,
  count(*) AS report_rows,
  avg(avg_median_sale_price) AS mean_price,
  avg(avg_active_listings) AS mean_listings,
  sum(avg_homes_sold) AS homes_sold
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM sale_price_weekly)
WHERE period_begin IS NOT NULL
GROUP BY ALL
