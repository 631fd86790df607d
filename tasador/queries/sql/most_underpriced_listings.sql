WITH ${clean_listings},
points AS (SELECT *, ln(1 + area) AS a, estrato::DOUBLE AS s, ln(1 + precio_venta) AS y FROM valid),
moments AS (
    SELECT avg(a) AS mean_a, avg(s) AS mean_s, avg(y) AS mean_y, if(min(a) < max(a), var_pop(a), 1) AS aa,
           if(min(s) < max(s), var_pop(s), 1) AS ss, covar_pop(a, s) AS sa, covar_pop(a, y) AS ay, covar_pop(s, y) AS sy
    FROM points WHERE dataset = 'train'
),
estimates AS (
    SELECT codigo, localidad, barrio, precio_venta AS actual,
           exp(mean_y + ((a - mean_a) * (ay * ss - sy * sa) + (s - mean_s) * (sy * aa - ay * sa)) / (aa * ss - sa * sa))
               - 1 AS predicted,
           (predicted - actual) / actual * 100 AS gap_pct
    FROM points, moments WHERE dataset = 'test'
)
SELECT codigo, row_number() OVER (ORDER BY gap_pct DESC, codigo)::INT AS place, actual, predicted, gap_pct, localidad,
       barrio
FROM estimates
WHERE gap_pct > 5
QUALIFY place <= 10
