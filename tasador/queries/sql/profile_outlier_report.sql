WITH ${described}
SELECT col_name, n, lower_fence, upper_fence, outliers AS iqr_outliers, 100 * outliers / row_count AS iqr_pct,
       z_outliers, 100 * z_outliers / row_count AS z_pct
FROM described
WHERE col_name NOT IN ('latitud', 'longitud', 'precio_arriendo')
