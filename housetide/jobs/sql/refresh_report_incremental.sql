-- with consolidated = append_lake
SELECT * FROM sale_price_weekly
