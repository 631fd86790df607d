WITH ${clean_listings},
lowest AS (SELECT min(precio_venta) AS price, min(area) AS size, min(administracion) AS fee FROM clean)
SELECT codigo, ln(1 + precio_venta + if(price <= 0, 1 - price, 0)) AS log_precio_venta,
       ln(1 + area + if(size <= 0, 1 - size, 0)) AS log_area,
       ln(1 + administracion + if(fee <= 0, 1 - fee, 0)) AS log_administracion
FROM clean, lowest
