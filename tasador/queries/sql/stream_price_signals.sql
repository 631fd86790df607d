WITH RECURSIVE ${captures},
inputs AS (
    SELECT capture_id AS id, feature, x::DOUBLE AS x
    FROM (SELECT * FROM captures WHERE precio_venta > 0 AND area > 0)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (${feature_names}))
),
chosen AS (SELECT * FROM saved_models WHERE deployed),
${model_scores}
SELECT model, capture_id, codigo, precio_venta, predicted, (predicted - precio_venta) / precio_venta * 100 AS gap_pct,
       ${verdict}
FROM scored JOIN captures ON capture_id = id
