WITH kept AS (
  SELECT * FROM market_deliveries QUALIFY dense_rank() OVER (ORDER BY delivered_at) <> 2
)
SELECT *, NULL::TIMESTAMP AS delivered_at
FROM market_lake
UNION ALL BY NAME
SELECT kept.*
FROM kept
ANTI JOIN market_lake AS lake
  ON kept.period_begin IS NOT DISTINCT FROM lake.period_begin
  AND kept.period_end IS NOT DISTINCT FROM lake.period_end
  AND kept.region_id IS NOT DISTINCT FROM lake.region_id
  AND kept.duration IS NOT DISTINCT FROM lake.duration
QUALIFY delivered_at
  = min(delivered_at) OVER (PARTITION BY period_begin, period_end, region_id, duration)
