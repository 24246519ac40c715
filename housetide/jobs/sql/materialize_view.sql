SELECT 'staged_market' AS relation, count(*) AS row_count FROM staged_market
UNION ALL SELECT 'cleaned_market', count(*) FROM cleaned_market
