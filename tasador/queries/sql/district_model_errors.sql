WITH ${scores}
SELECT model, coalesce(localidad, 'Desconocido') AS localidad, count(*) AS n, avg(actual) AS mean_price,
       avg(actual - predicted) AS bias, sqrt(avg((actual - predicted) ** 2)) AS rmse,
       avg(abs(actual - predicted)) AS mae, 100 * avg(abs(actual - predicted) / greatest(actual, 1)) AS mape
FROM usable LEFT JOIN listings USING (codigo)
WHERE dataset = 'test'
GROUP BY ALL
