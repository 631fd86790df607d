WITH ${clean_listings},
kept AS (
    SELECT *, precio_venta / area AS precio_m2, coalesce(barrio, 'Desconocido') AS named_barrio FROM clean
    WHERE precio_venta IS NOT NULL AND area > 0 AND estrato BETWEEN 1 AND 6 AND latitud BETWEEN 4.55 AND 4.85
      AND longitud BETWEEN -74.2 AND -74
),
by_price AS (
    SELECT kept.* FROM kept, (SELECT quantile_cont(precio_venta, [0.01, 0.99]) AS b FROM kept)
    WHERE precio_venta BETWEEN b[1] AND b[2]
),
by_area AS (
    SELECT by_price.* FROM by_price, (SELECT quantile_cont(area, [0.01, 0.99]) AS b FROM by_price)
    WHERE area BETWEEN b[1] AND b[2]
),
trimmed AS (
    SELECT by_area.* FROM by_area, (SELECT quantile_cont(administracion, [0.01, 0.99]) AS b FROM by_area)
    WHERE administracion BETWEEN b[1] AND b[2]
),
limited AS (
    SELECT codigo, precio_m2, localidad, antiguedad,
           precio_venta + if(min(precio_venta) OVER () <= 0, 1 - min(precio_venta) OVER (), 0) AS precio_venta, area,
           administracion + if(min(administracion) OVER () <= 0, 1 - min(administracion) OVER (), 0) AS administracion,
           if(habitaciones IS NULL, NULL, least(habitaciones, quantile_cont(habitaciones, 0.99) OVER ()))
               AS habitaciones,
           if(banos IS NULL, NULL, least(banos, quantile_cont(banos, 0.99) OVER ())) AS banos,
           if(parqueaderos IS NULL, NULL, least(parqueaderos, quantile_cont(parqueaderos, 0.99) OVER ()))
               AS parqueaderos,
           if(100 * count(*) OVER (PARTITION BY named_barrio) > count(*) OVER (), named_barrio, 'Otros')
               AS barrio_grouped
    FROM trimmed
),
encoded AS (
    SELECT *, 'train' AS dataset,
           if(localidad IS NULL, avg(precio_venta) OVER (), avg(precio_venta) OVER (PARTITION BY localidad))
               AS localidad_encoded,
           count(*) OVER (PARTITION BY barrio_grouped) / count(*) OVER () AS barrio_freq_encoded
    FROM limited
),
${robustly_scaled}
SELECT codigo, precio_venta, area, administracion, ln(1 + precio_venta) AS log_precio_venta, ln(1 + area) AS log_area,
       ln(1 + administracion) AS log_administracion, precio_m2, habitaciones, banos, parqueaderos,
       coalesce(antiguedad, (SELECT antiguedad FROM kept WHERE antiguedad IS NOT NULL
                             GROUP BY antiguedad ORDER BY count(*) DESC, antiguedad LIMIT 1),
                'Desconocido') AS antiguedad,
       localidad_encoded, barrio_grouped, barrio_freq_encoded, z['area'] AS scaled_area,
       z['administracion'] AS scaled_administracion, z['parqueaderos'] AS scaled_parqueaderos,
       z['precio_m2'] AS scaled_precio_m2, z['localidad_encoded'] AS scaled_localidad_encoded
FROM encoded JOIN scaled USING (codigo)
