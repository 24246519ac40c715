SELECT * FROM sale_price_weekly ORDER BY period_begin DESC NULLS LAST
