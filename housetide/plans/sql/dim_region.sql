SELECT DISTINCT region_id, region_name FROM cleaned_market
