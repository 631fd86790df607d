WITH by_area AS (
    SELECT feature_rows.*
    FROM feature_rows,
         (SELECT quantile_cont(area, [0.01, 0.99]) AS b FROM feature_rows WHERE dataset = 'train' AND isfinite(area))
    WHERE area BETWEEN b[1] AND b[2]
),
fee_bounds AS (
    SELECT quantile_cont(administracion, [0.01, 0.99]) AS b
    FROM by_area WHERE dataset = 'train' AND isfinite(administracion)
)
SELECT codigo, dataset, area, administracion, if(isfinite(log_precio_venta), log_precio_venta, NULL) AS log_precio_venta
FROM by_area, fee_bounds
WHERE administracion BETWEEN b[1] AND b[2]
