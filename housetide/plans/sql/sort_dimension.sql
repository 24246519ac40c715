SELECT * FROM dim_region ORDER BY region_name, region_id NULLS FIRST
