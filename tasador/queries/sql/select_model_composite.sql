WITH ${model_fits}
SELECT model, train_r2, test_r2, overfit_gap, cv_r2_mean, cv_r2_std,
       coalesce(1 - cv_r2_std / greatest(0.1, abs(cv_r2_mean)), 0) AS stability,
       0.6 * test_r2 + 0.2 * stability + 0.2 * (1 - least(overfit_gap, 0.3) / 0.3) AS score,
       row_number() OVER (ORDER BY score DESC, model) = 1 AS is_best
FROM summary
WHERE overfit_gap IS NOT NULL
