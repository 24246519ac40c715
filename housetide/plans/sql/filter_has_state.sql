SELECT * FROM market_lake WHERE string_split(region_name, ',')[2] IS NOT NULL
