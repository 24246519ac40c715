WITH yearly AS (
  SELECT
    state_name, region_name, measure_name, year(period_begin) AS period_year, avg(figure) AS figure
  FROM report_measures
  WHERE region_name IS NOT NULL AND period_begin IS NOT NULL AND figure > 0
    AND measure_name IN ('avg_median_sale_price', 'avg_median_days_on_market')
  GROUP BY ALL
)
SELECT
  state_name,
  region_name,
  measure_name,
  min(period_year)::INTEGER AS first_year,
  max(period_year)::INTEGER AS last_year,
  arg_min(figure, period_year) AS start_value,
  arg_max(figure, period_year) AS end_value,
  end_value / start_value AS total_factor,
  pow(total_factor, 1 / (last_year - first_year)) AS annual_factor
FROM yearly
GROUP BY state_name, region_name, measure_name
HAVING count(*) >= 2
