-- Found, missing and unlisted sheets of every delivered workbook against the allow-list.
WITH files AS (SELECT file_id, string_split(path, '/')[-1] AS workbook, sheet_names FROM landing_files),
allow AS (SELECT DISTINCT workbook, sheet, dataset FROM sheet_manifest),
listed AS (SELECT f.file_id, a.sheet, a.dataset FROM files f JOIN allow a USING (workbook)),
present AS (SELECT DISTINCT file_id, unnest(sheet_names) AS sheet FROM files)
SELECT coalesce(l.file_id, p.file_id) AS file_id, coalesce(l.sheet, p.sheet) AS sheet,
       CASE WHEN l.sheet IS NOT NULL AND p.sheet IS NOT NULL THEN 'found'
            WHEN l.sheet IS NOT NULL THEN 'missing' ELSE 'unlisted' END AS status,
       l.dataset
FROM listed l FULL JOIN present p ON l.file_id = p.file_id AND l.sheet = p.sheet
