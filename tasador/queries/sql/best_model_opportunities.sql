WITH ${signals},
${clean_listings},
best AS (
    SELECT model FROM usable WHERE dataset = 'test' GROUP BY model HAVING min(actual) < max(actual)
    ORDER BY 1 - avg((actual - predicted) ** 2) / var_pop(actual) DESC, model LIMIT 1
)
SELECT codigo, model, signal, row_number() OVER (PARTITION BY signal ORDER BY abs(gap_pct) DESC, codigo) AS place,
       confidence, actual, predicted, gap_pct,
       direccion, barrio, localidad, area, estrato, habitaciones, banos, parqueaderos, administracion
FROM latest JOIN best USING (model) LEFT JOIN clean USING (codigo)
WHERE signal != 'MANTENER'
