SELECT * EXCLUDE (region_type, region_name, state_name, region, division) FROM cleaned_market
