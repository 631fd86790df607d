WITH ${captures},
pointed AS (
    SELECT *, replace(distancia_estacion_tm_m, ',', '.') AS station, replace(distancia_parque_m, ',', '.') AS park
    FROM captures
)
SELECT capture_id, latitud, longitud,
       if(regexp_full_match(station, ${plain_decimal}), station::DOUBLE, NULL) AS distancia_estacion_tm_m,
       if(regexp_full_match(park, ${plain_decimal}), park::DOUBLE, NULL) AS distancia_parque_m
FROM pointed
