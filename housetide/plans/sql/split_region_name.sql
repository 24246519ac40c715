SELECT
  region_name,
  count(*) AS row_count,
  string_split(region_name, ',')[1] AS place,
  string_split(region_name, ',')[2] AS state_part
FROM market_lake
GROUP BY region_name
