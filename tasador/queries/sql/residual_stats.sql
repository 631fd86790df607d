WITH ${scores}
SELECT model, dataset, count(*) AS n, avg(e) AS mean_residual, max(std) AS std_residual, min(e) AS min_residual,
       max(e) AS max_residual, 100 * count(*) FILTER (abs(e) <= std) / count(*) AS within_std_pct
FROM (SELECT *, stddev_pop(e) OVER (PARTITION BY model, dataset) AS std FROM usable)
GROUP BY model, dataset
