-- Plan, fiscal year and month groups holding more than one finance line (null keys form their own group).
WITH k AS (
  SELECT CAST(equableid AS BIGINT) AS equableid,
         CAST(CASE WHEN regexp_matches(regexp_replace(year, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g'), '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$') THEN TRY_CAST(regexp_replace(year, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS BIGINT) AS year,
         CASE WHEN regexp_matches(regexp_replace(month, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g'), '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$') THEN TRY_CAST(regexp_replace(month, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS month
  FROM finance_full_raw
)
SELECT equableid, year, month, count(*)::BIGINT AS count FROM k GROUP BY ALL HAVING count(*) > 1
