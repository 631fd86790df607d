clean AS (
    SELECT * REPLACE (
        if(isfinite(precio_venta), precio_venta, NULL) AS precio_venta,
        if(isfinite(precio_arriendo), precio_arriendo, NULL) AS precio_arriendo,
        if(isfinite(administracion), administracion, NULL) AS administracion,
        if(isfinite(area), area, NULL) AS area,
        if(isfinite(habitaciones), habitaciones, NULL) AS habitaciones,
        if(isfinite(banos), banos, NULL) AS banos,
        if(isfinite(parqueaderos), parqueaderos, NULL) AS parqueaderos,
        if(isfinite(latitud), latitud, NULL) AS latitud,
        if(isfinite(longitud), longitud, NULL) AS longitud)
    FROM listings
),
priced AS (SELECT *, precio_venta / area AS precio_m2 FROM clean WHERE precio_venta > 0 AND area > 0),
loose AS (SELECT * FROM priced WHERE latitud BETWEEN 4.4 AND 4.9 AND longitud BETWEEN -74.3 AND -74),
valid AS (
    SELECT *, if(md5('42:split:' || codigo) < '33333334', 'test', 'train') AS dataset
    FROM priced
    WHERE estrato BETWEEN 1 AND 6 AND latitud BETWEEN 4.55 AND 4.85 AND longitud BETWEEN -74.2 AND -74
)
