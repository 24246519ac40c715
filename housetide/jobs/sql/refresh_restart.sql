-- with consolidated = lake_after_retry
SELECT * FROM mart_sizes
UNION ALL SELECT unnest(['lake', 'consolidated']), count(*) FROM consolidated
