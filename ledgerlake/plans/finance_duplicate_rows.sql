-- Surplus copies of whole finance-panel rows, file_id left out; CSV missing tokens equal nulls.
WITH t AS (SELECT CASE WHEN COLUMNS(* EXCLUDE (file_id)) NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
THEN COLUMNS(* EXCLUDE (file_id)) END FROM finance_full_raw)
SELECT (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t)))::BIGINT AS duplicate_rows FROM t
