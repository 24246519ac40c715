SELECT
  delivered_at,
  count(*) AS row_count,
  count(DISTINCT region_id) AS region_count,
  max(period_end)::DATE AS latest_end,
  count(*) FILTER (
    period_begin IS NULL OR period_end IS NULL OR region_id IS NULL OR duration IS NULL
  ) AS incomplete_keys,
  count(*) FILTER (median_sale_price > 0 AND isfinite(median_sale_price)) / count(*) AS priced_share
FROM market_deliveries
GROUP BY ALL
