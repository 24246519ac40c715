SELECT
  region_type,
  duration,
  count(*) AS row_count,
  count(DISTINCT region_id) AS region_count,
  min(period_begin) AS first_begin,
  max(period_end) AS last_end,
  sum(active_listings)::BIGINT AS listings_total
FROM scan_tsv
GROUP BY ALL
