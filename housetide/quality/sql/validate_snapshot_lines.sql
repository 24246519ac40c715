WITH feed AS (
  SELECT list(column_name) AS headings, list(column_type) AS kinds
  FROM (DESCRIBE SELECT * FROM market_lake)
), judged AS (
  SELECT
    *,
    [
      CASE kinds[i]
        WHEN 'VARCHAR' THEN texts[i] IS NULL
        WHEN 'INTEGER' THEN ints[i] IS NULL
        WHEN 'BIGINT' THEN longs[i] IS NULL
        WHEN 'DOUBLE' THEN doubles[i] IS NULL
        ELSE times[i] IS NULL
      END
      FOR i IN range(1, 41)
    ] AS is_missing,
    [headings[i] FOR i IN range(1, 41) IF is_missing[i] AND cells[i] NOT IN ('', 'NA')][1] AS bad,
    [headings[i] FOR i IN [1, 2, 6, 7] IF is_missing[i]][1] AS absent,
    CASE
      WHEN line_no = 1 THEN if([lower(c) FOR c IN cells] = headings, NULL, 'bad_header')
      WHEN is_blank THEN 'blank'
      WHEN len(cells) != 40 THEN 'cell_count'
      WHEN bad IS NOT NULL THEN 'bad_cell'
      WHEN absent IS NOT NULL THEN 'missing_key'
    END AS fault
  FROM (
    SELECT *, (SELECT headings FROM feed) AS headings, (SELECT kinds FROM feed) AS kinds
    FROM snapshot_cells
  )
)
SELECT
  file_name,
  line_no,
  fault,
  len(cells)::INTEGER AS cell_count,
  CASE fault WHEN 'bad_cell' THEN bad WHEN 'missing_key' THEN absent END AS bad_column
FROM judged
WHERE fault IS NOT NULL
