${scores},
fits AS (
    SELECT model, dataset, sqrt(avg((actual - predicted) ** 2)) AS rmse, avg(abs(actual - predicted)) AS mae,
           100 * avg(abs(actual - predicted) / greatest(actual, 1)) AS mape,
           if(min(actual) < max(actual), 1 - avg((actual - predicted) ** 2) / var_pop(actual), NULL) AS r2
    FROM usable
    GROUP BY ALL
),
folds AS (
    SELECT model, sqrt(avg((label - prediction) ** 2)) AS rmse,
           if(min(label) < max(label), 1 - avg((label - prediction) ** 2) / var_pop(label), NULL) AS r2
    FROM fold_predictions
    WHERE isfinite(label) AND isfinite(prediction)
    GROUP BY model, fold
),
summary AS (
    SELECT model, train.r2 AS train_r2, test.r2 AS test_r2, train.rmse AS train_rmse, test.rmse AS test_rmse,
           test.mae AS test_mae, test.mape AS test_mape, train.r2 - test.r2 AS overfit_gap, cv.* EXCLUDE (model)
    FROM (SELECT * FROM fits WHERE dataset = 'test') test
    LEFT JOIN (SELECT * FROM fits WHERE dataset = 'train') train USING (model)
    LEFT JOIN (
        SELECT model, avg(rmse) AS cv_rmse_mean, stddev_pop(rmse) AS cv_rmse_std,
               avg(r2) AS cv_r2_mean, stddev_pop(r2) AS cv_r2_std
        FROM folds GROUP BY model
    ) cv USING (model)
)
