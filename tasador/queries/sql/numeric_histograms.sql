WITH ${listing_cells},
spans AS (
    SELECT col_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM number_cells
    WHERE x IS NOT NULL AND col_name IN ('precio_venta', 'area', 'habitaciones', 'banos', 'administracion')
    GROUP BY col_name
),
counts AS (
    SELECT col_name, least(29, floor((x - lo) * 30 / (hi - lo))) AS bin, count(*) AS n
    FROM number_cells JOIN spans USING (col_name)
    WHERE x IS NOT NULL
    GROUP BY ALL
)
SELECT col_name, bin::INT AS bin, lo + bin * (hi - lo) / 30 AS bin_low, lo + (bin + 1) * (hi - lo) / 30 AS bin_high,
       coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(30)) AS bin FROM spans) LEFT JOIN counts USING (col_name, bin)
