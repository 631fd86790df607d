WITH ${captures},
judged AS (
    SELECT *, CASE WHEN codigo IS NULL THEN 'codigo'
                   WHEN (precio_venta > 0) IS NOT TRUE THEN 'precio_venta'
                   WHEN (area > 0) IS NOT TRUE THEN 'area'
                   WHEN (estrato BETWEEN 1 AND 6) IS NOT TRUE THEN 'estrato'
                   WHEN (latitud BETWEEN 4.55 AND 4.85) IS NOT TRUE THEN 'latitud'
                   WHEN (longitud BETWEEN -74.2 AND -74) IS NOT TRUE THEN 'longitud' END AS reason
    FROM captures
)
SELECT capture_id, codigo, if(reason IS NULL, 'accepted', 'rejected') AS status, reason, latitud, longitud,
       if(reason IS NULL, precio_venta / area, NULL) AS precio_m2
FROM judged
