WITH ${scores}
SELECT model, dataset, date_trunc('week', fecha)::DATE AS week_start, count(*) AS n, avg(e) AS bias,
       sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, max(abs(e)) AS max_error,
       if(min(label) < max(label), 1 - avg(e * e) / var_pop(label), NULL) AS r2
FROM usable
WHERE fecha IS NOT NULL
GROUP BY ALL
