SELECT count(*) AS n, min(precio_venta) AS min_price, max(precio_venta) AS max_price, avg(precio_venta) AS mean_price,
       median(precio_venta) AS median_price
FROM listings
WHERE isfinite(precio_venta)
