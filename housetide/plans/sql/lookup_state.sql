SELECT state_code, region_name, row_count, state_name, region, division
FROM extract_state_code
LEFT JOIN state_lookup ON state_code = state_code_id
