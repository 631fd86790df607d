WITH ${clean_listings},
limits AS (
    SELECT prices[k] AS low_price, prices[-k] AS high_price, units[k] AS low_unit, units[-k] AS high_unit
    FROM (
        SELECT count(*) // 100 + 1 AS k, list(precio_venta ORDER BY precio_venta) AS prices,
               list(precio_m2 ORDER BY precio_m2) AS units
        FROM loose
    )
)
SELECT codigo, precio_venta, precio_m2, least(greatest(precio_venta, low_price), high_price) AS winsorized_precio_venta,
       least(greatest(precio_m2, low_unit), high_unit) AS winsorized_precio_m2
FROM loose, limits
