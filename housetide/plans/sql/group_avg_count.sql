SELECT * FROM sale_price_weekly
