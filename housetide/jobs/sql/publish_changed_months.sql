SELECT
  date_trunc('month', period_begin)::DATE AS period_month,
  count(*) FILTER (NOT is_new) AS rows_before,
  count(*) FILTER (is_new) AS rows_added,
  count(*) AS rows_after,
  bool_or(is_new) AS changed
FROM (
  SELECT period_begin, false AS is_new FROM market_lake
  UNION ALL
  SELECT period_begin, true FROM latest_new_rows
)
GROUP BY ALL
