SELECT 'delivered' AS relation, count(*) AS row_count FROM market_deliveries
UNION ALL SELECT 'new', count(*) FROM anti_join_new_rows
