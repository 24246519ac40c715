SELECT
  measure_name,
  row_number() OVER (
    PARTITION BY measure_name ORDER BY round(avg(figure), 4) DESC, state_name
  )::INTEGER AS rank_no,
  state_name,
  avg(figure) AS mean_value
FROM report_measures
WHERE state_name IS NOT NULL
GROUP BY measure_name, state_name
QUALIFY rank_no <= 10
