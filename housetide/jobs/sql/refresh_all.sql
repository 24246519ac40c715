-- with consolidated = lake_after_ingest
SELECT * FROM sale_price_weekly
