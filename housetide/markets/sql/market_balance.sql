SELECT
  state_name,
  date_trunc('month', period_begin)::DATE AS period_month,
  count(*) FILTER (weeks_of_supply < 17) AS sellers_rows,
  count(*) FILTER (weeks_of_supply BETWEEN 17 AND 26) AS balanced_rows,
  count(*) FILTER (weeks_of_supply > 26) AS buyers_rows,
  sellers_rows / count(*) AS sellers_share,
  avg(avg_sale_to_list_ratio) AS mean_sale_to_list
FROM metro_weeks
WHERE state_name IS NOT NULL AND weeks_of_supply > 0
GROUP BY state_name, period_month
