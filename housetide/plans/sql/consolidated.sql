-- The feed rows that the models are built on.
SELECT * FROM market_lake
