-- Distinct actuarial firm names as a CSV read gives them (no trimming or case folding), null included.
SELECT DISTINCT CASE WHEN actuarialfirm IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE actuarialfirm END AS actuarialfirm
FROM finance_full_raw
