-- For every plan id: which finance datasets hold it, over which fiscal years, and in how many datasets.
WITH t AS (
  SELECT 'full' AS ds, CAST(equableid AS BIGINT) AS equableid, CAST(CASE WHEN regexp_matches(regexp_replace(year, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g'), '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$') THEN TRY_CAST(regexp_replace(year, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS BIGINT) AS year FROM finance_full_raw
  UNION ALL SELECT 'contributions', CAST(equableid AS BIGINT), CAST(CASE WHEN regexp_matches(regexp_replace(year, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g'), '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$') THEN TRY_CAST(regexp_replace(year, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS BIGINT) FROM finance_contributions_raw
  UNION ALL SELECT 'investments', CAST(equableid AS BIGINT), CAST(CASE WHEN regexp_matches(regexp_replace(year, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g'), '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$') THEN TRY_CAST(regexp_replace(year, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS BIGINT) FROM finance_investments_raw
  UNION ALL SELECT 'allocations', CAST(equableid AS BIGINT), CAST(CASE WHEN regexp_matches(regexp_replace(year, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g'), '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$') THEN TRY_CAST(regexp_replace(year, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS BIGINT) FROM finance_allocations_raw
  UNION ALL SELECT 'unfunded', CAST(equableid AS BIGINT), CAST(CASE WHEN regexp_matches(regexp_replace(year, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g'), '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$') THEN TRY_CAST(regexp_replace(year, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS BIGINT) FROM unfunded_liabilities_raw
), a AS (
  SELECT equableid, bool_or(ds = 'full') AS in_full, bool_or(ds = 'contributions') AS in_contributions,
         bool_or(ds = 'investments') AS in_investments, bool_or(ds = 'allocations') AS in_allocations,
         bool_or(ds = 'unfunded') AS in_unfunded, min(year) AS first_year, max(year) AS last_year
  FROM t WHERE equableid IS NOT NULL GROUP BY equableid
)
SELECT *, (in_full::INT + in_contributions::INT + in_investments::INT + in_allocations::INT + in_unfunded::INT) AS datasets FROM a
