WITH RECURSIVE ${feature_cells},
inputs AS (SELECT codigo AS id, feature, x FROM feature_cells),
chosen AS (SELECT * FROM saved_models),
${model_scores}
SELECT model, id AS codigo, prediction, predicted AS predicted_price FROM scored
