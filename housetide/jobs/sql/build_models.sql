SELECT relation, 'table' AS kept_as, row_count FROM mart_sizes
UNION ALL SELECT relation, 'view', row_count FROM materialize_view
UNION ALL SELECT 'state_lookup', 'table', count(*) FROM state_lookup
