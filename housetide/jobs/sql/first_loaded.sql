-- The rows that revisions are merged into.
SELECT * FROM market_lake
