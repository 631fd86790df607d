${described},
profile AS (
    SELECT col_name, 'numeric' AS role, 100 * (row_count - n) / row_count AS missing_pct,
           100 * outliers / row_count AS outlier_pct, skewness, NULL::BIGINT AS levels
    FROM described
    UNION ALL
    SELECT col_name, 'categorical', 100 * (count(*) - count(category)) / count(*), NULL, NULL, count(DISTINCT category)
    FROM text_cells
    GROUP BY col_name
)
