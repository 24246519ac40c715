WITH unmatched AS (
  SELECT region_name, state_code, row_count, string_split(region_name, ',')[2:] AS pieces
  FROM lookup_state
  WHERE state_code IS NOT NULL AND state_name IS NULL
), readings AS (
  SELECT
    region_name,
    generate_subscripts(pieces, 1) AS place,
    regexp_extract_all(upper(unnest(pieces)), '\pL+') AS words
  FROM unmatched
), spellings AS (
  SELECT state_name, regexp_extract_all(upper(unnest([state_code_id, state_name])), '\pL+') AS known
  FROM state_lookup
), suggestions AS (
  SELECT
    region_name,
    first(
      state_name
      ORDER BY words NOT IN (known, known || ['METRO', 'AREA']), -place, -len(known), state_name
    ) AS suggested_state
  FROM readings
  JOIN spellings ON len(known) > 0 AND words[:len(known)] = known
  GROUP BY ALL
)
SELECT region_name, state_code, row_count, suggested_state
FROM unmatched
LEFT JOIN suggestions USING (region_name)
