SELECT * FROM market_lake
