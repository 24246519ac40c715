SELECT state_code_id, state_name, region, division FROM state_lookup
