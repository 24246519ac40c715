SELECT
  measure_name,
  row_number() OVER (
    PARTITION BY measure_name
    ORDER BY round(avg(figure), 4) DESC, region_name, state_name NULLS LAST
  )::INTEGER AS rank_no,
  state_name,
  region_name,
  avg(figure) AS mean_value
FROM report_measures
WHERE region_name IS NOT NULL AND measure_name != 'avg_active_listings_with_price_drops'
GROUP BY measure_name, state_name, region_name
QUALIFY rank_no <= 10
