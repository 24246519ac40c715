SELECT *
FROM market_deliveries
WHERE period_begin IS NOT NULL AND period_end IS NOT NULL
  AND region_id IS NOT NULL AND duration IS NOT NULL
