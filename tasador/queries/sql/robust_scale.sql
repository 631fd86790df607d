WITH ${feature_cells},
quartiles AS (
    SELECT feature, quantile_cont(x, [0.25, 0.5, 0.75]) AS q FROM feature_cells WHERE dataset = 'train' GROUP BY feature
),
scaled AS (
    SELECT codigo, dataset, 'scaled_' || feature AS name, (x - q[2]) / if(q[3] = q[1], 1, q[3] - q[1]) AS z
    FROM feature_cells LEFT JOIN quartiles USING (feature)
)
SELECT * FROM scaled PIVOT (first(z) FOR name IN (${scaled_feature_names}))
