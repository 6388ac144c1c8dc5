-- Plans with a finite assumed return or discount rate above 1 (percent units) on any line.
WITH t AS (
  SELECT CAST(equableid AS BIGINT) AS equableid, CASE WHEN regexp_matches(regexp_replace(arr, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g'), '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$') THEN TRY_CAST(regexp_replace(arr, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS arr, CASE WHEN regexp_matches(regexp_replace(discountrate, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g'), '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$') THEN TRY_CAST(regexp_replace(discountrate, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS discountrate
  FROM finance_full_raw
)
SELECT equableid, count(*)::BIGINT AS rows,
       count_if(arr > 1 OR discountrate > 1)::BIGINT AS percent_rows,
       max(CASE WHEN isfinite(arr) THEN arr END) AS max_arr
FROM t GROUP BY equableid
HAVING bool_or(coalesce(isfinite(arr) AND arr > 1, false) OR coalesce(isfinite(discountrate) AND discountrate > 1, false))
