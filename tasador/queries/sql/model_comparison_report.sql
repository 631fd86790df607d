WITH ${scores},
wide AS (
    SELECT model, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
           if(bool_or(label = 0), NULL, 100 * avg(abs(e / nullif(label, 0)))) AS mape,
           if(min(label) < max(label), 1 - avg(e * e) / var_pop(label), NULL) AS r2
    FROM usable WHERE dataset = 'test' GROUP BY model
)
SELECT model, metric, metric_value, if(metric = 'r2', metric_value, 1 / (1 + metric_value)) AS normalised,
       if(metric = 'rmse', metric_value / nullif(max(metric_value) OVER (PARTITION BY metric), 0), NULL)
           AS share_of_worst,
       metric_value IS NOT NULL AND row_number() OVER (
           PARTITION BY metric ORDER BY if(metric = 'r2', -metric_value, metric_value) NULLS LAST, model) = 1 AS is_best
FROM wide UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (rmse, mae, mape, r2))
