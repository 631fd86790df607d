WITH ${signals},
found AS (
    SELECT model, signal, confidence, estrato::VARCHAR AS estrato, count(*) OVER (PARTITION BY model) AS total
    FROM latest LEFT JOIN listings USING (codigo)
    WHERE signal != 'MANTENER'
)
SELECT model, dimension, category, count(*) AS n, 100 * count(*) / max(total) AS share_pct
FROM found UNPIVOT (category FOR dimension IN (signal, confidence, estrato))
GROUP BY ALL
