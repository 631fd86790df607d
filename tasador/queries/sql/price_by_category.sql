WITH ${listing_cells}
SELECT col_name, category,
       row_number() OVER (PARTITION BY col_name ORDER BY avg(precio_venta) DESC NULLS LAST, category)::INT AS place,
       count(precio_venta) AS n, avg(precio_venta) AS mean_price, median(precio_venta) AS median_price,
       stddev_samp(precio_venta) AS std_price, min(precio_venta) AS min_price, max(precio_venta) AS max_price
FROM text_cells
WHERE category IS NOT NULL
GROUP BY col_name, category
QUALIFY place <= 5 OR count(*) OVER (PARTITION BY col_name) <= 15
