WITH ${clean_listings},
${amenities}
SELECT codigo, coalesce(barrio, 'Desconocido') AS barrio, precio_venta, area, precio_m2, banos / area AS banos_por_area,
       habitaciones / area AS habitaciones_por_area, amenities_score, ln(1 + precio_venta) AS log_precio_venta
FROM valid JOIN amenities USING (codigo)
