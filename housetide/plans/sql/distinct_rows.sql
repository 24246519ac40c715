SELECT DISTINCT
  region_id, region_name, region_type_id, region_type, state_code, state_name, region, division
FROM cleaned_market
