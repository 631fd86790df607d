WITH ${clean_listings},
dense AS (SELECT 2 * count(COLUMNS(*)) >= count(*) FROM clean),
kept AS (
    SELECT clean.* FROM clean, dense
    WHERE (clean.precio_venta > 0 OR NOT dense.precio_venta) AND (clean.area > 0 OR NOT dense.area)
      AND (clean.latitud BETWEEN 4.4 AND 4.9 OR NOT dense.latitud)
      AND (clean.longitud BETWEEN -74.3 AND -74 OR NOT dense.longitud)
),
modes AS (
    SELECT map(list(col_name), list(category)) AS mode_of
    FROM (
        SELECT col_name, category FROM kept UNPIVOT (category FOR col_name IN (localidad, barrio))
        GROUP BY col_name, category
        QUALIFY row_number() OVER (PARTITION BY col_name ORDER BY count(*) DESC, category) = 1
    )
),
filled AS (
    SELECT k.codigo,
           if(dense.precio_venta, k.precio_venta, NULL) AS price, if(dense.area, k.area, NULL) AS area,
           if(dense.administracion, coalesce(k.administracion, median(k.administracion) OVER ()), NULL) AS fee,
           if(dense.parqueaderos, coalesce(k.parqueaderos, median(k.parqueaderos) OVER ()), NULL) AS parking,
           if(dense.estrato, coalesce(k.estrato, median(k.estrato::DOUBLE) OVER ()), NULL) AS estrato,
           if(dense.localidad, coalesce(k.localidad, mode_of['localidad'], 'DESCONOCIDO'), NULL) AS district,
           if(dense.barrio, coalesce(k.barrio, mode_of['barrio'], 'DESCONOCIDO'), NULL) AS barrio
    FROM kept k, dense, modes
),
limits AS (
    SELECT list(price ORDER BY price)[count(*) // 100 + 1] AS low,
           list(price ORDER BY price DESC)[count(*) // 100 + 1] AS high, if(min(fee) < 0, 1 - min(fee), 0) AS shift
    FROM filled
),
derived AS (
    SELECT filled.*, least(greatest(price, low), high) AS precio_venta, fee + shift AS administracion,
           precio_venta / area AS precio_m2
    FROM filled, limits
),
scaled AS (
    SELECT codigo, map(list(col_name), list(z)) AS z
    FROM (
        SELECT codigo, col_name,
               if(count(DISTINCT x) OVER own > 2, (x - avg(x) OVER own) / stddev_pop(x) OVER own, NULL) AS z
        FROM derived UNPIVOT (x FOR col_name IN (precio_venta, area, administracion, estrato, precio_m2))
        WINDOW own AS (PARTITION BY col_name)
    )
    GROUP BY codigo
)
SELECT codigo, precio_venta, administracion, ln(1 + price) AS log_precio_venta, ln(1 + area) AS log_area,
       ln(1 + administracion) AS log_administracion, precio_m2, parking / area AS parqueaderos_por_area,
       if(district IS NULL, NULL, precio_m2 > median(precio_m2) OVER (PARTITION BY district))::INT AS indicador_lujo,
       if(count(district) OVER (PARTITION BY district) BETWEEN 1 AND 9, 'OTROS', district) AS localidad,
       nullif(count(barrio) OVER (PARTITION BY barrio), 0) / count(*) OVER () AS barrio_freq_encoded,
       z['precio_venta'] AS scaled_precio_venta, z['area'] AS scaled_area,
       z['administracion'] AS scaled_administracion, z['estrato'] AS scaled_estrato, z['precio_m2'] AS scaled_precio_m2
FROM derived LEFT JOIN scaled USING (codigo)
