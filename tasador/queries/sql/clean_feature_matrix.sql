WITH ${feature_cells},
filled AS (
    SELECT * REPLACE (coalesce(x, median(x) FILTER (dataset = 'train') OVER (PARTITION BY feature), 0) AS x)
    FROM feature_cells
    WHERE log_precio_venta IS NOT NULL
),
figures AS (
    SELECT feature, avg(x) AS mean, if(min(x) < max(x), stddev_pop(x), 1) AS std
    FROM filled WHERE dataset = 'train' GROUP BY feature
),
scaled AS (
    SELECT codigo, dataset, log_precio_venta, 'scaled_' || feature AS name,
           (x - coalesce(mean, 0)) / coalesce(std, 1) AS z
    FROM filled LEFT JOIN figures USING (feature)
)
SELECT * FROM scaled PIVOT (first(z) FOR name IN (${scaled_feature_names}))
