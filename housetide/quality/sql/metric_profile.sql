WITH figures AS (
  SELECT period_year, metric_name, if(isfinite(raw_figure), raw_figure, NULL) AS figure
  FROM (
    SELECT
      year(period_begin)::INTEGER AS period_year,
      COLUMNS(lambda name: NOT name SIMILAR TO 'period_.*|region_.*|duration|last_updated|.*_yoy')
        ::DOUBLE
    FROM market_lake
  ) UNPIVOT INCLUDE NULLS (raw_figure FOR metric_name IN (COLUMNS(* EXCLUDE (period_year))))
)
SELECT
  period_year,
  metric_name,
  count(figure) AS value_count,
  count(*) - count(figure) AS missing_count,
  min(figure) AS min_value,
  max(figure) AS max_value,
  avg(figure) AS mean_value,
  stddev_samp(figure) AS std_dev
FROM figures
GROUP BY ALL
