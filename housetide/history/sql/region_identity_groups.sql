WITH RECURSIVE labels AS (
  SELECT DISTINCT region_id, nullif(region_name, '') AS full_name
  FROM market_lake
  WHERE region_id IS NOT NULL
), reachable AS (
  SELECT region_id AS origin, region_id FROM labels
  UNION
  SELECT origin, namesake.region_id
  FROM reachable
  JOIN labels AS own USING (region_id)
  JOIN labels AS namesake USING (full_name)
)
SELECT
  origin AS region_id,
  min(labels.region_id) AS group_id,
  count(DISTINCT labels.region_id) AS group_size,
  count(DISTINCT full_name) AS name_count
FROM reachable
JOIN labels USING (region_id)
GROUP BY origin
