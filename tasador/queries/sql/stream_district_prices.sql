WITH ${captures}
SELECT fecha::DATE AS day, localidad, count(*) AS n, avg(precio_venta) AS mean_price, min(precio_venta) AS min_price,
       max(precio_venta) AS max_price, avg(area) AS mean_area, avg(precio_venta / area) AS mean_precio_m2
FROM captures
WHERE fecha IS NOT NULL AND localidad IS NOT NULL AND precio_venta > 0 AND area > 0
GROUP BY ALL
