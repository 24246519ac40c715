SELECT DISTINCT region_type_id, region_type FROM cleaned_market
