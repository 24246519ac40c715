SELECT
  period_begin, period_end, region_id, duration,
  count(*) AS row_count,
  count(DISTINCT struct_pack(*COLUMNS(* EXCLUDE (last_updated)))) AS version_count,
  version_count > 1 AS conflicting,
  min(last_updated) AS first_updated,
  max(last_updated) AS latest_updated
FROM market_lake
GROUP BY period_begin, period_end, region_id, duration
HAVING row_count > 1
