WITH key_values AS (
  SELECT
    'market_lake' AS relation,
    period_begin || '|' || period_end || '|' || region_id || '|' || duration AS key_value
  FROM market_lake
  UNION ALL SELECT 'fact_market', unique_id FROM fact_market
  UNION ALL SELECT 'dim_region', region_id::VARCHAR FROM dim_region
  UNION ALL SELECT 'dim_region_type', region_type_id::VARCHAR FROM dim_region_type
  UNION ALL SELECT 'dim_state', state_code FROM dim_state
), counts AS (
  SELECT *, count(*) AS copies, key_value IS NOT NULL AND copies > 1 AS is_repeated
  FROM key_values
  GROUP BY relation, key_value
)
SELECT
  relation,
  coalesce(sum(copies), 0)::BIGINT AS row_count,
  coalesce(sum(copies) FILTER (key_value IS NULL), 0)::BIGINT AS null_key_rows,
  count(*) FILTER (is_repeated) AS repeated_keys,
  coalesce(sum(copies) FILTER (is_repeated), 0)::BIGINT AS repeated_rows,
  repeated_keys = 0 AS passed
FROM unnest(['market_lake', 'fact_market', 'dim_region', 'dim_region_type', 'dim_state'])
  AS tested (relation)
LEFT JOIN counts USING (relation)
GROUP BY relation
