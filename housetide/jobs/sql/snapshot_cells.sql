-- Each line's cells, and what they would be as values of each type.
SELECT
  *,
  trim(line_text, ' ' || chr(9)) = '' AS is_blank,
  [regexp_replace(c, '^"(.*)"$', '\1') FOR c IN string_split(line_text, chr(9))] AS cells,
  [nullif(c, '') FOR c IN cells] AS texts,
  [TRY_CAST(regexp_extract(c, '^[+-]?\d+$') AS INTEGER) FOR c IN cells] AS ints,
  [TRY_CAST(regexp_extract(c, '^[+-]?\d+$') AS BIGINT) FOR c IN cells] AS longs,
  [TRY_CAST(regexp_extract(c, '^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$') AS DOUBLE) FOR c IN cells]
    AS doubles,
  [TRY_CAST(regexp_extract(c, '^\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?$') AS TIMESTAMP) FOR c IN cells]
    AS times
FROM snapshot_lines
