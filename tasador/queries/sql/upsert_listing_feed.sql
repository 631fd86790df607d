WITH ${clean_listings},
${captures},
versions AS (SELECT * FROM captures WHERE codigo IS NOT NULL UNION ALL BY NAME SELECT * FROM clean)
SELECT codigo,
       CASE WHEN capture_id IS NULL THEN 'keep' WHEN codigo IN (SELECT codigo FROM listings) THEN 'update'
            ELSE 'insert' END AS action,
       capture_id, fecha, precio_venta, area, administracion, estrato, latitud, longitud, localidad, barrio, direccion
FROM versions
QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY fecha DESC NULLS LAST, capture_id DESC NULLS LAST) = 1
