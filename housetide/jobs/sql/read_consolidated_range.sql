SELECT *
FROM market_lake
WHERE period_begin >= '2025-10-15' AND period_begin < '2026-01-15'
  AND region_name = 'Velmora Bay, BA metro area'
