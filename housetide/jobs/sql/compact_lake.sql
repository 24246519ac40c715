SELECT
  date_trunc('month', period_begin)::DATE AS period_month,
  sum(copies)::BIGINT AS rows_before,
  count(*) AS rows_after,
  sum(copies - 1)::BIGINT AS rows_removed
FROM (SELECT *, count(*) AS copies FROM market_lake GROUP BY ALL)
GROUP BY ALL
