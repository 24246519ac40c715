SELECT 'dim_region' AS relation, count(*) AS row_count FROM dim_region
UNION ALL SELECT 'dim_region_type', count(*) FROM dim_region_type
UNION ALL SELECT 'dim_state', count(*) FROM dim_state
UNION ALL SELECT 'fact_market', count(*) FROM fact_market
UNION ALL SELECT 'report_weekly', count(*) FROM report_weekly
UNION ALL SELECT 'report_monthly', count(*) FROM report_monthly
UNION ALL SELECT 'report_quarterly', count(*) FROM report_quarterly
UNION ALL SELECT 'sale_price_weekly', count(*) FROM sale_price_weekly
