SELECT *
FROM fact_market
LEFT JOIN dim_region_type USING (region_type_id)
LEFT JOIN dim_region USING (region_id)
LEFT JOIN dim_state USING (state_code)
