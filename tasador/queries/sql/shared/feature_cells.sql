feature_cells AS (
    SELECT codigo, dataset, if(isfinite(log_precio_venta), log_precio_venta, NULL) AS log_precio_venta, feature,
           if(isfinite(x), x, NULL) AS x
    FROM feature_rows UNPIVOT INCLUDE NULLS (x FOR feature IN (${feature_names}))
)
