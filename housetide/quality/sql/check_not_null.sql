WITH counts AS (
  (
    UNPIVOT (
      SELECT 'market_lake' AS relation, count(*) AS row_count, count(COLUMNS(*)) FROM market_lake
    ) ON COLUMNS(* EXCLUDE (relation, row_count)) INTO NAME column_name VALUE filled
  ) UNION ALL (
    UNPIVOT (
      SELECT 'fact_market' AS relation, count(*) AS row_count, count(COLUMNS(*)) FROM fact_market
    ) ON COLUMNS(* EXCLUDE (relation, row_count)) INTO NAME column_name VALUE filled
  )
)
SELECT relation, column_name, row_count, row_count - filled AS null_count, null_count = 0 AS passed
FROM counts
