WITH profiles AS (
  SELECT
    region_id,
    [
      ln(avg(median_sale_price)),
      ln(avg(median_sale_ppsf)),
      ln(avg(active_listings)),
      ln(avg(median_days_on_market))
    ] AS traits
  FROM market_lake
  WHERE region_type = 'metro' AND duration = '1 weeks' AND region_id IS NOT NULL
    AND COLUMNS('^(median_sale_(price|ppsf)|active_listings|median_days_on_market)$') > 0
    AND isfinite(median_sale_price + median_sale_ppsf + median_days_on_market)
  GROUP BY ALL
), distances AS (
  SELECT
    own.region_id,
    other.region_id AS neighbour_id,
    list_distance(own.traits, other.traits) AS distance
  FROM profiles AS own
  JOIN profiles AS other ON own.region_id != other.region_id
)
SELECT
  region_id,
  row_number() OVER (PARTITION BY region_id ORDER BY distance, neighbour_id)::INTEGER AS rank_no,
  neighbour_id,
  distance
FROM distances
QUALIFY rank_no <= 5
