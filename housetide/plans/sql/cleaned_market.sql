WITH located AS (
  SELECT
    period_begin, period_end, region_type, region_type_id, region_name,
    state_code, state_name, region, division,
    parsed.* EXCLUDE (
      period_begin, period_end, region_type, region_type_id, region_name, state_code
    )
  FROM project_columns AS parsed
  LEFT JOIN state_lookup ON state_code = state_code_id
  WHERE active_listings IS NOT NULL AND state_code IS NOT NULL
)
SELECT *
FROM located
QUALIFY row_number() OVER (
  PARTITION BY
    period_begin, period_end, region_type, region_name, state_name, duration, active_listings
  -- A whole row sorts column by column, with nulls last.
  ORDER BY last_updated DESC NULLS LAST, region_id NULLS LAST, located
) = 1
