WITH ${importances},
leaders AS (
    SELECT feature, avg(importance) AS mean_importance,
           row_number() OVER (ORDER BY avg(importance) DESC, feature)::INT AS place
    FROM importances GROUP BY feature
)
SELECT feature, model, place, importance, mean_importance
FROM importances JOIN leaders USING (feature)
WHERE place <= 10
