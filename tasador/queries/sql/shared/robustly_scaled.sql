-- Per row of encoded, maps from column name to the scaled value z and to the train median.
cells AS (
    SELECT codigo, dataset, col_name, x FROM encoded
    UNPIVOT INCLUDE NULLS (x FOR col_name IN (area, administracion, banos, parqueaderos, precio_m2, localidad_encoded))
),
quartiles AS (
    SELECT col_name, quantile_cont(x, [0.25, 0.5, 0.75]) AS q FROM cells WHERE dataset = 'train' GROUP BY col_name
),
scaled AS (
    SELECT codigo, map(list(col_name), list((x - q[2]) / if(q[3] = q[1], 1, q[3] - q[1]))) AS z,
           map(list(col_name), list(q[2])) AS median_of
    FROM cells JOIN quartiles USING (col_name)
    GROUP BY codigo
)
