-- Normalised column names produced by two or more non-blank header cells of one sheet.
WITH h AS (
  SELECT file_id, sheet, unnest(cells) AS raw_header, unnest(generate_series(1, len(cells))) AS position
  FROM sheet_rows WHERE row_number = 1
), n AS (
  SELECT file_id, sheet, position::BIGINT AS position, raw_header,
         replace(replace(replace(lower(regexp_replace(raw_header, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g')), ' ', '_'), '%', 'pct'), '/', '_') AS column_name
  FROM h WHERE raw_header IS NOT NULL
)
SELECT file_id, sheet, column_name, list(position ORDER BY position) AS positions,
       list(raw_header ORDER BY position) AS raw_headers
FROM n GROUP BY file_id, sheet, column_name HAVING count(*) > 1
