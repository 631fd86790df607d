WITH ${clean_listings}
SELECT localidad, row_number() OVER (ORDER BY avg(precio_venta) DESC NULLS LAST, localidad)::INT AS place,
       count(precio_venta) AS price_count, avg(precio_venta) AS mean_price, median(precio_venta) AS median_price,
       avg(area) AS mean_area, avg(estrato) AS mean_estrato
FROM clean
WHERE localidad IS NOT NULL
GROUP BY localidad
QUALIFY place <= 10
