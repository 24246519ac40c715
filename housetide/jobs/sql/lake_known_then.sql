SELECT *
FROM market_lake
WHERE (last_updated > '2026-03-05' OR period_begin > '2026-03-05' OR period_end > '2026-03-05')
  IS NOT TRUE
