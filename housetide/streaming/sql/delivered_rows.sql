SELECT * EXCLUDE (delivered_at) FROM market_deliveries
