SELECT filter_id, report.*
FROM dashboard_filters
JOIN sale_price_weekly AS report
  ON (coalesce(len(state_names), 0) = 0 OR list_contains(state_names, state_name))
  AND (coalesce(len(region_names), 0) = 0 OR list_contains(region_names, region_name))
  AND (date_from IS NULL OR period_begin::DATE >= date_from)
  AND (date_to IS NULL OR period_begin::DATE <= date_to)
