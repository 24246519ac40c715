WITH kept AS (
  SELECT *
  FROM market_deliveries
  JOIN state_lookup ON state_code_id = regexp_replace(
    left(string_split(region_name, ',')[2], 3), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
  )
  WHERE region_type = 'metro' AND duration = '1 weeks'
    AND region_id IS NOT NULL AND period_begin IS NOT NULL AND active_listings IS NOT NULL
  QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY region_id, period_begin)
)
SELECT
  state_name,
  period_begin,
  count(*) AS row_count,
  count(DISTINCT region_id) AS region_count,
  sum(active_listings)::BIGINT AS listings_total,
  avg(median_sale_price) FILTER (isfinite(median_sale_price)) AS mean_price
FROM kept
GROUP BY ALL
