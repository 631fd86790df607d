WITH ${model_fits}
SELECT model, row_number() OVER (ORDER BY test_r2 DESC NULLS LAST, model)::INT AS place, train_r2, test_r2, train_rmse,
       test_rmse, test_mae, test_mape, cv_rmse_mean, cv_rmse_std, overfit_gap,
       CASE WHEN overfit_gap < 0.02 THEN 'EXCELENTE' WHEN overfit_gap < 0.05 THEN 'BUENO'
            WHEN overfit_gap < 0.1 THEN 'MODERADO' WHEN overfit_gap >= 0.1 THEN 'ALTO' END AS overfit,
       CASE WHEN test_r2 > 0.8 THEN 'EXCELENTE' WHEN test_r2 > 0.7 THEN 'BUENO' WHEN test_r2 > 0.6 THEN 'ACEPTABLE'
            WHEN test_r2 <= 0.6 THEN 'MEJORABLE' END AS grade
FROM summary
