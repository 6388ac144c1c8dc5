-- Columns with no value at all (after CSV missing tokens) in the finance panel and the liability sheet.
WITH ft AS (SELECT * EXCLUDE (file_id) FROM finance_full_raw),
ut AS (SELECT * EXCLUDE (file_id) FROM unfunded_liabilities_raw),
f AS (SELECT * FROM ft UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
u AS (SELECT * FROM ut UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
SELECT 'finance_full_raw' AS table_name, column_name FROM f GROUP BY column_name HAVING count_if(v IS NOT NULL AND v NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) = 0
UNION ALL
SELECT 'unfunded_liabilities_raw', column_name FROM u GROUP BY column_name HAVING count_if(v IS NOT NULL AND v NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) = 0
