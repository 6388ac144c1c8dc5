-- Percent of missing cells per finance-panel column (CSV missing tokens count as missing), highest first.
WITH t AS (SELECT * EXCLUDE (file_id) FROM finance_full_raw),
cells AS (SELECT * FROM t UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
SELECT column_name, 100.0 * count_if(v IS NULL OR v IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS null_pct
FROM cells GROUP BY column_name HAVING count_if(v IS NULL OR v IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) > 0
ORDER BY null_pct DESC
