WITH ${trimmed_split},
named AS (SELECT * REPLACE (coalesce(barrio, 'Desconocido') AS barrio) FROM trimmed),
train AS (SELECT * FROM named WHERE dataset = 'train'),
overall AS (
    SELECT count(*) AS n, avg(precio_venta) AS mean_price, quantile_cont(banos, 0.99) AS most_banos,
           quantile_cont(parqueaderos, 0.99) AS most_parqueaderos
    FROM train
),
districts AS (SELECT localidad, avg(precio_venta) AS district_mean FROM train WHERE localidad IS NOT NULL GROUP BY ALL),
common AS (
    SELECT barrio, count(*) AS own FROM train, overall WHERE barrio != 'Otros' GROUP BY barrio, n HAVING 100 * own > n
),
encoded AS (
    SELECT codigo, dataset, precio_venta, area, precio_m2, administracion,
           if(banos > most_banos, most_banos, banos) AS banos,
           if(parqueaderos > most_parqueaderos, most_parqueaderos, parqueaderos) AS parqueaderos,
           coalesce(district_mean, if(dataset = 'train', mean_price, (SELECT avg(district_mean) FROM districts)))
               AS localidad_encoded,
           coalesce(own, n - (SELECT coalesce(sum(own), 0) FROM common)) / n AS barrio_freq_encoded
    FROM named LEFT JOIN districts USING (localidad) LEFT JOIN common USING (barrio), overall
),
${robustly_scaled}
SELECT codigo, dataset, ln(1 + precio_venta) AS log_precio_venta, area, precio_m2, administracion,
       coalesce(banos, median_of['banos'], 0) AS banos,
       coalesce(parqueaderos, median_of['parqueaderos'], 0) AS parqueaderos,
       coalesce(localidad_encoded, median_of['localidad_encoded']) AS localidad_encoded, barrio_freq_encoded,
       z['area'] AS scaled_area, z['administracion'] AS scaled_administracion, coalesce(z['banos'], 0) AS scaled_banos,
       coalesce(z['parqueaderos'], 0) AS scaled_parqueaderos,
       coalesce(z['localidad_encoded'], 0) AS scaled_localidad_encoded
FROM encoded JOIN scaled USING (codigo)
