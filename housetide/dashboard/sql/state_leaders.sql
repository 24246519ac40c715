WITH places AS (
  SELECT
    measure_name,
    state_name,
    rank() OVER (
      PARTITION BY measure_name, period_begin ORDER BY round(avg(figure), 4) DESC
    ) AS place
  FROM report_measures
  WHERE state_name IS NOT NULL AND period_begin IS NOT NULL
    AND measure_name IN ('avg_median_sale_price', 'avg_median_sale_ppsf')
  GROUP BY measure_name, period_begin, state_name
)
SELECT
  measure_name,
  state_name,
  count(*) AS weeks_ranked,
  count(*) FILTER (place = 1) AS weeks_first,
  count(*) FILTER (place <= 5) AS weeks_top_five,
  avg(place) AS mean_rank
FROM places
GROUP BY ALL
