splits AS (SELECT * FROM model_nodes WHERE feature IS NOT NULL AND isfinite(gain)),
importances AS (
    SELECT model, feature, deployed,
           if(family = 'linear', abs(weight), coalesce(own_gain / nullif(all_gain, 0), 0)) AS importance
    FROM model_terms
    JOIN saved_models USING (model)
    LEFT JOIN (SELECT model, feature, sum(gain) AS own_gain FROM splits GROUP BY ALL) USING (model, feature)
    LEFT JOIN (SELECT model, sum(gain) AS all_gain FROM splits GROUP BY ALL) USING (model)
)
