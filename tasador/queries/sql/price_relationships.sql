WITH ${column_pairs}
SELECT col_b AS col_name, row_number() OVER (ORDER BY r DESC NULLS LAST, col_b)::INT AS place, n, r, slope, intercept,
       CASE WHEN abs(r) > 0.5 THEN 'FUERTE' WHEN abs(r) > 0.3 THEN 'MODERADA' ELSE 'DÉBIL' END AS strength,
       CASE WHEN r > 0.7 THEN 'FUERTE' WHEN r > 0.3 THEN 'MODERADA' ELSE 'DÉBIL' END AS signed_strength
FROM pairs
WHERE col_a = 'precio_venta'
