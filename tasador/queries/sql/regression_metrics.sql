WITH ${scores},
errors AS (
    SELECT model, dataset, 'log' AS scale, label AS y, e, abs(label) AS d FROM usable
    UNION ALL
    SELECT model, dataset, 'price', actual, actual - predicted, greatest(actual, 1) FROM usable
)
SELECT model, dataset, scale, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       if(min(y) < max(y), 1 - avg(e * e) / var_pop(y), NULL) AS r2,
       if(min(d) > 0, 100 * avg(abs(e) / nullif(d, 0)), NULL) AS mape, stddev_pop(e) AS residual_std,
       max(abs(e)) AS max_error, avg(y) AS mean_actual, 100 * rmse / nullif(mean_actual, 0) AS rmse_pct,
       100 * mae / nullif(mean_actual, 0) AS mae_pct
FROM errors
GROUP BY model, dataset, scale
