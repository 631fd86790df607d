SELECT model, fold, count(*) AS n, avg((label - prediction) ** 2) AS mse, sqrt(mse) AS rmse,
       if(min(label) < max(label), 1 - mse / var_pop(label), NULL) AS r2
FROM fold_predictions
WHERE isfinite(label) AND isfinite(prediction)
GROUP BY model, fold
