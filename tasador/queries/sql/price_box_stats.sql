WITH ${listing_cells},
prices AS (
    SELECT col_name, category, precio_venta AS x FROM text_cells WHERE col_name != 'barrio' AND category IS NOT NULL
    UNION ALL
    SELECT 'all', 'all', precio_venta FROM clean
),
boxes AS (
    SELECT col_name, category, count(*) AS n, quantile_cont(x, 0.25) AS q1, median(x) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM prices WHERE x IS NOT NULL GROUP BY ALL
)
SELECT col_name, category, n, q1, median, q3,
       least(min(x) FILTER (x >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low,
       greatest(max(x) FILTER (x <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high,
       count(*) FILTER (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM boxes JOIN prices USING (col_name, category)
GROUP BY col_name, category, n, q1, median, q3
