WITH lookups AS (
  UNPIVOT (
    SELECT
      (SELECT count(*) FROM dim_region WHERE region_id = fact.region_id) AS dim_region,
      (SELECT count(*) FROM dim_region_type WHERE region_type_id = fact.region_type_id)
        AS dim_region_type,
      (SELECT count(*) FROM dim_state WHERE state_code = fact.state_code) AS dim_state
    FROM fact_market AS fact
  ) ON COLUMNS(*) INTO NAME dimension_name VALUE hits
)
SELECT
  dimension_name,
  count(hits) AS fact_rows,
  count(*) FILTER (hits = 0) AS unmatched_rows,
  count(*) FILTER (hits > 1) AS multiplied_rows,
  coalesce(sum(hits), 0)::BIGINT + unmatched_rows AS joined_rows
FROM unnest(['dim_region', 'dim_region_type', 'dim_state']) AS tested (dimension_name)
LEFT JOIN lookups USING (dimension_name)
GROUP BY dimension_name
