WITH ${feature_cells},
kept AS (
    SELECT codigo, dataset, (10 - count(x) OVER (PARTITION BY codigo))::INT AS missing_features, log_precio_venta,
           feature, x
    FROM feature_cells
    WHERE log_precio_venta IS NOT NULL
    QUALIFY missing_features < 5
),
filled AS (
    SELECT * REPLACE (coalesce(x, median(x) FILTER (dataset = 'train') OVER (PARTITION BY feature), 0) AS x) FROM kept
)
SELECT * FROM filled PIVOT (first(x) FOR feature IN (${feature_names}))
