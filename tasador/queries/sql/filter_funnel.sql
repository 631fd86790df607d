WITH ${clean_listings},
checks AS (
    SELECT codigo, 'loose' AS preset, ['all', 'precio_venta', 'area', 'latitud', 'longitud'] AS rules,
           [true, precio_venta > 0, area > 0, latitud BETWEEN 4.4 AND 4.9, longitud BETWEEN -74.3 AND -74] AS passed
    FROM clean
    UNION ALL
    SELECT codigo, 'strict', ['all', 'precio_venta', 'area', 'estrato', 'latitud', 'longitud'],
           [true, precio_venta > 0, area > 0, estrato BETWEEN 1 AND 6, latitud BETWEEN 4.55 AND 4.85,
            longitud BETWEEN -74.2 AND -74]
    FROM clean
),
steps AS (
    SELECT preset, step::INT AS step, rules[step + 1] AS rule, count(*) AS row_count,
           count(*) FILTER (len([ok FOR ok IN passed[:step + 1] IF ok]) = step + 1) AS rows_left
    FROM (SELECT *, unnest(range(len(rules))) AS step FROM checks)
    GROUP BY ALL
)
SELECT preset, step, rule, rows_left,
       coalesce(lag(rows_left) OVER (PARTITION BY preset ORDER BY step) - rows_left, 0) AS rows_removed,
       100 * rows_left / row_count AS retention_pct
FROM steps
