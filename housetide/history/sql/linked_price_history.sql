SELECT
  if(
    count(*) OVER (PARTITION BY group_id) = count(DISTINCT week_start) OVER (PARTITION BY group_id),
    group_id,
    region_id
  ) AS place_id,
  week_start,
  price,
  region_id
FROM weekly_prices
JOIN region_identity_groups USING (region_id)
