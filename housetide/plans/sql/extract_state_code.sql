SELECT
  region_name,
  count(*) AS row_count,
  regexp_replace(
    left(string_split(region_name, ',')[2], 3), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
  ) AS state_code
FROM market_lake
GROUP BY region_name
