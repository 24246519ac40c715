WITH verdicts AS (
  SELECT
    region_type IN ('metro', 'county') AS known_type,
    duration IN ('1 weeks', '4 weeks', '12 weeks') AS known_duration,
    period_end::DATE - period_begin::DATE
      = CASE duration WHEN '1 weeks' THEN 6 WHEN '4 weeks' THEN 27 WHEN '12 weeks' THEN 83 END
      AS period_length,
    last_updated >= period_end AS updated_after_end,
    median_sale_price > 0 AND isfinite(median_sale_price) AS price_positive,
    active_listings >= 0 AS listings_not_negative,
    percent_active_listings_with_price_drops BETWEEN 0 AND 1 AS share_in_range
  FROM market_lake
), tallies AS (
  UNPIVOT (SELECT [count(COLUMNS(*)), count(nullif(COLUMNS(*), true))] FROM verdicts)
  ON COLUMNS(*) INTO NAME rule_name VALUE tally
)
SELECT rule_name, tally[1] AS rows_checked, tally[2] AS rows_failed FROM tallies
