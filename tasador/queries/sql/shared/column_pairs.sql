${listing_cells},
column_order AS (
    SELECT unnest(names) AS col_name, generate_subscripts(names, 1) AS position
    FROM (SELECT ['precio_venta', 'area', 'habitaciones', 'banos', 'estrato', 'parqueaderos', 'administracion',
                  'latitud', 'longitud', 'precio_arriendo'] AS names)
),
ordered_cells AS (SELECT * FROM number_cells JOIN column_order USING (col_name)),
pairs AS (
    SELECT a.col_name AS col_a, b.col_name AS col_b, count(a.x + b.x) AS n, nullif(corr(a.x, b.x), 'nan') AS r,
           nullif(regr_slope(a.x, b.x), 'nan') AS slope, regr_intercept(a.x, b.x) AS intercept
    FROM ordered_cells a JOIN ordered_cells b ON a.codigo = b.codigo AND a.position < b.position
    GROUP BY ALL
)
