SELECT *
FROM market_deliveries AS offered
ANTI JOIN market_lake AS lake
  ON offered.period_begin IS NOT DISTINCT FROM lake.period_begin
  AND offered.period_end IS NOT DISTINCT FROM lake.period_end
  AND offered.region_id IS NOT DISTINCT FROM lake.region_id
  AND offered.duration IS NOT DISTINCT FROM lake.duration
