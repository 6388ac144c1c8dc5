-- Every header cell with its normalised column name and whether another cell of the sheet shares it.
WITH h AS (
  SELECT file_id, sheet, unnest(cells) AS raw_header, unnest(generate_series(1, len(cells))) AS position
  FROM sheet_rows WHERE row_number = 1
), n AS (
  SELECT file_id, sheet, position::BIGINT AS position, raw_header,
         replace(replace(replace(lower(regexp_replace(coalesce(raw_header, 'Unnamed: ' || (position - 1)::VARCHAR),
                 '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g')), ' ', '_'), '%', 'pct'), '/', '_') AS column_name
  FROM h
)
SELECT file_id, sheet, position, raw_header, column_name,
       count(*) OVER (PARTITION BY file_id, sheet, column_name) > 1 AS collision
FROM n
