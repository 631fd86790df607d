WITH ${clean_listings},
medians AS (SELECT localidad, median(precio_m2) AS district_median FROM priced GROUP BY localidad)
SELECT codigo, localidad, precio_m2, district_median, if(precio_m2 > district_median, 1, 0) AS indicador_lujo
FROM priced LEFT JOIN medians USING (localidad)
