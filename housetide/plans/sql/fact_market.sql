SELECT
  md5(
    coalesce(period_begin::VARCHAR, '_dbt_utils_surrogate_key_null_')
    || '-' || state_code
    || '-' || coalesce(region_id::VARCHAR, '_dbt_utils_surrogate_key_null_')
  ) AS unique_id,
  *
FROM project_except
