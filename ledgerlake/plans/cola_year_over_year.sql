-- Mean cost-of-living adjustment paid per tier in 2022 and 2023, the change, and row counts per year.
WITH t AS (
  SELECT CAST(CASE WHEN regexp_matches(regexp_replace(equableclassid, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g'), '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$') THEN TRY_CAST(regexp_replace(equableclassid, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS BIGINT) AS equableclassid, CASE WHEN regexp_matches(regexp_replace(cola_actual, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g'), '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$') THEN TRY_CAST(regexp_replace(cola_actual, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS cola, sheet
  FROM cola_actuals_raw WHERE sheet IN ('COLA Actuals 2022', 'COLA Actuals 2023')
), a AS (
  SELECT equableclassid,
         avg(CASE WHEN sheet = 'COLA Actuals 2022' AND isfinite(cola) THEN cola END) AS cola_2022,
         avg(CASE WHEN sheet = 'COLA Actuals 2023' AND isfinite(cola) THEN cola END) AS cola_2023,
         count_if(sheet = 'COLA Actuals 2022')::BIGINT AS rows_2022,
         count_if(sheet = 'COLA Actuals 2023')::BIGINT AS rows_2023
  FROM t WHERE equableclassid IS NOT NULL GROUP BY equableclassid
)
SELECT equableclassid, cola_2022, cola_2023, cola_2023 - cola_2022 AS change, rows_2022, rows_2023 FROM a
