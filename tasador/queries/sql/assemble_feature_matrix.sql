WITH ${clean_listings}
SELECT codigo,
       [coalesce(x, 0) FOR x IN [administracion, area, habitaciones, banos, parqueaderos, estrato, latitud, longitud,
                                 gimnasio, ascensor, conjunto_cerrado, piscina, salon_comunal, terraza, vigilancia,
                                 chimenea]] AS features,
       ln(1 + precio_venta) AS label
FROM valid
