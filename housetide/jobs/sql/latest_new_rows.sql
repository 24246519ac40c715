SELECT * EXCLUDE (delivered_at)
FROM anti_join_new_rows
WHERE delivered_at = (SELECT max(delivered_at) FROM market_deliveries)
