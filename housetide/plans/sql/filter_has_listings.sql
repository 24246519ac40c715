SELECT * FROM market_lake WHERE active_listings IS NOT NULL
