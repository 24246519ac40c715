SELECT unique_id, period_begin, state_code, region_id FROM fact_market
