SELECT DISTINCT state_code, state_name, region, division FROM cleaned_market
