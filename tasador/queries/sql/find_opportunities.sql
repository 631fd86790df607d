WITH RECURSIVE ${appraised_rows},
${clean_listings}
SELECT model, codigo, actual, predicted, predicted - actual AS gap, gap / nullif(actual, 0) * 100 AS gap_pct,
       ${verdict},
       direccion, barrio, localidad, area, estrato, habitaciones, banos, parqueaderos, administracion
FROM appraised LEFT JOIN clean USING (codigo)
WHERE abs(gap_pct) > 5
