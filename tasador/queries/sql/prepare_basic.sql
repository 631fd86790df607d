WITH ${clean_listings},
${amenities},
derived AS (
    SELECT *, replace(distancia_estacion_tm_m, ',', '.') AS station_text,
           replace(distancia_parque_m, ',', '.') AS park_text,
           if(regexp_full_match(station_text, ${plain_decimal}), station_text::DOUBLE, NULL) AS station,
           if(regexp_full_match(park_text, ${plain_decimal}), park_text::DOUBLE, NULL) AS park,
           estrato || '_' || localidad AS cross_key
    FROM loose JOIN amenities USING (codigo)
),
modes AS (
    SELECT map(list(col_name), list(category)) AS mode_of
    FROM (
        SELECT col_name, category
        FROM derived UNPIVOT (category FOR col_name IN (localidad, barrio, antiguedad, cross_key))
        GROUP BY col_name, category
        QUALIFY row_number() OVER (PARTITION BY col_name ORDER BY count(*) DESC, category) = 1
    )
)
SELECT codigo, precio_venta, coalesce(precio_arriendo, median(precio_arriendo) OVER ()) AS precio_arriendo, area,
       coalesce(administracion, median(administracion) OVER ()) AS administracion,
       coalesce(habitaciones, median(habitaciones) OVER ()) AS habitaciones,
       coalesce(banos, median(banos) OVER ()) AS banos,
       coalesce(parqueaderos, median(parqueaderos) OVER ()) AS parqueaderos,
       coalesce(estrato, median(estrato::DOUBLE) OVER ()) AS estrato,
       coalesce(station, median(station) OVER ()) AS distancia_estacion_tm_m,
       coalesce(park, median(park) OVER ()) AS distancia_parque_m,
       coalesce(localidad, mode_of['localidad'], 'DESCONOCIDO') AS localidad,
       coalesce(barrio, mode_of['barrio'], 'DESCONOCIDO') AS barrio,
       coalesce(antiguedad, mode_of['antiguedad'], 'DESCONOCIDO') AS antiguedad,
       CASE derived.antiguedad WHEN 'MENOS DE 1 ANO' THEN 0.5 WHEN 'ENTRE 0 Y 5 ANOS' THEN 2.5
            WHEN 'ENTRE 5 Y 10 ANOS' THEN 7.5 WHEN 'ENTRE 10 Y 20 ANOS' THEN 15 WHEN 'MAS DE 20 ANOS' THEN 25
            ELSE 10 END::DOUBLE AS antiguedad_num,
       precio_m2, amenities_score, coalesce(cross_key, mode_of['cross_key'], 'DESCONOCIDO') AS estrato_localidad
FROM derived, modes
