WITH ${signals},
barrios AS (
    SELECT model, coalesce(barrio, 'Desconocido') AS barrio, count(*) AS n, count(*) FILTER (gap_pct > 5) AS buys,
           count(*) FILTER (gap_pct < -5) AS sells, median(gap_pct) AS median_gap_pct,
           coalesce(sum(gap) FILTER (gap_pct > 5), 0) AS potential_gain
    FROM latest LEFT JOIN listings USING (codigo)
    WHERE gap_pct IS NOT NULL
    GROUP BY ALL
)
SELECT model, barrio, row_number() OVER (PARTITION BY model ORDER BY buys DESC, barrio) AS place, n, buys, sells,
       median_gap_pct, potential_gain
FROM barrios
