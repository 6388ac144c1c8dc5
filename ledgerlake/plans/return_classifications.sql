-- Distinct return classifications as a CSV read gives them, null included.
SELECT DISTINCT CASE WHEN returnclassification IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE returnclassification END AS returnclassification
FROM finance_full_raw
