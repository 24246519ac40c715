-- The weekly price report with one row per measure that has a value.
UNPIVOT (SELECT * FROM sale_price_weekly) ON COLUMNS('^avg_') INTO NAME measure_name VALUE figure
