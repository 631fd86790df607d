${feature_cells},
inputs AS (SELECT codigo AS id, feature, x FROM feature_cells),
chosen AS (SELECT * FROM saved_models WHERE deployed),
${model_scores},
appraised AS (
    SELECT model, codigo, predicted,
           if(isfinite(log_precio_venta), exp(greatest(least(log_precio_venta, 100), -100)) - 1, NULL) AS actual
    FROM scored JOIN feature_rows ON codigo = id
)
