captures AS (
    SELECT * REPLACE (
        if(isfinite(precio_venta), precio_venta, NULL) AS precio_venta,
        if(isfinite(administracion), administracion, NULL) AS administracion,
        if(isfinite(area), area, NULL) AS area,
        if(isfinite(habitaciones), habitaciones, NULL) AS habitaciones,
        if(isfinite(banos), banos, NULL) AS banos,
        if(isfinite(parqueaderos), parqueaderos, NULL) AS parqueaderos,
        if(regexp_full_match(latitud, ${plain_decimal}), latitud::DOUBLE, NULL) AS latitud,
        if(regexp_full_match(longitud, ${plain_decimal}), longitud::DOUBLE, NULL) AS longitud)
    FROM (
        SELECT DISTINCT * REPLACE (replace(latitud, ',', '.') AS latitud, replace(longitud, ',', '.') AS longitud)
        FROM listing_feed
    )
)
