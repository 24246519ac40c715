SELECT * FROM market_lake
UNION ALL
SELECT * FROM latest_new_rows
