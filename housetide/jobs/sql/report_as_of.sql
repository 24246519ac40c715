-- with first_loaded = lake_known_then
-- with keyed_deliveries = deliveries_known_then
-- with consolidated = upsert_revisions
SELECT * FROM sale_price_weekly
