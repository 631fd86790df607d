WITH ${model_fits}
SELECT model, train_r2, test_r2, overfit_gap, test_rmse - train_rmse AS rmse_gap,
       CASE WHEN overfit_gap < 0.05 THEN 'BAJO' WHEN overfit_gap < 0.1 THEN 'MODERADO' ELSE 'ALTO' END AS overfit,
       test_r2 - least(10 * overfit_gap, 0.5) AS score, row_number() OVER (ORDER BY score DESC, model) = 1 AS is_best
FROM summary
WHERE overfit_gap IS NOT NULL
