SELECT
  * REPLACE (string_split(region_name, ',')[1] AS region_name),
  regexp_replace(
    left(string_split(region_name, ',')[2], 3), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
  ) AS state_code
FROM staged_market
