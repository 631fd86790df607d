WITH ${listing_cells},
totals AS (
    SELECT col_name, count(*) AS row_count, count(DISTINCT category) AS levels,
           count(*) - count(category) AS null_count
    FROM text_cells GROUP BY col_name
),
counts AS (SELECT col_name, category, count(*) AS n FROM text_cells WHERE category IS NOT NULL GROUP BY ALL)
SELECT col_name, category, row_number() OVER (PARTITION BY col_name ORDER BY n DESC, category)::INT AS place, n,
       100 * n / row_count AS pct, levels, null_count
FROM counts JOIN totals USING (col_name)
QUALIFY place <= 10
