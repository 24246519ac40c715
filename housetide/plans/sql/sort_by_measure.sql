SELECT * FROM report_weekly ORDER BY max_median_sale_price DESC NULLS LAST
