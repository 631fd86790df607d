WITH ${clean_listings}
SELECT codigo, if(md5('42:split:' || codigo) < '33333334', 'test', 'train') AS dataset,
       CASE WHEN precio_venta > 0 THEN ln(1 + precio_venta) END AS log_precio_venta
FROM clean
