-- Each gain/loss line's aggregate total against the sum of its nine aggregate sources.
WITH t AS (
  SELECT CAST(equableid AS BIGINT) AS equableid, CAST(CASE WHEN regexp_matches(regexp_replace(year, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g'), '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$') THEN TRY_CAST(regexp_replace(year, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS BIGINT) AS year, file_id,
         CASE WHEN regexp_matches(regexp_replace(agginterest, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g'), '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$') THEN TRY_CAST(regexp_replace(agginterest, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END + CASE WHEN regexp_matches(regexp_replace(agginvest, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g'), '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$') THEN TRY_CAST(regexp_replace(agginvest, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END + CASE WHEN regexp_matches(regexp_replace(aggdemo, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g'), '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$') THEN TRY_CAST(regexp_replace(aggdemo, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END + CASE WHEN regexp_matches(regexp_replace(aggassume, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g'), '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$') THEN TRY_CAST(regexp_replace(aggassume, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END + CASE WHEN regexp_matches(regexp_replace(aggbenefit, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g'), '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$') THEN TRY_CAST(regexp_replace(aggbenefit, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END
         + CASE WHEN regexp_matches(regexp_replace(aggcont, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g'), '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$') THEN TRY_CAST(regexp_replace(aggcont, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END + CASE WHEN regexp_matches(regexp_replace(aggother, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g'), '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$') THEN TRY_CAST(regexp_replace(aggother, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END + CASE WHEN regexp_matches(regexp_replace(agglegacy, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g'), '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$') THEN TRY_CAST(regexp_replace(agglegacy, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END + CASE WHEN regexp_matches(regexp_replace(aggundoc, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g'), '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$') THEN TRY_CAST(regexp_replace(aggundoc, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS component_sum,
         CASE WHEN regexp_matches(regexp_replace(aggtotal, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g'), '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$') THEN TRY_CAST(regexp_replace(aggtotal, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS aggtotal
  FROM unfunded_liabilities_raw
)
SELECT equableid, year, file_id, component_sum, aggtotal, aggtotal - component_sum AS difference FROM t
