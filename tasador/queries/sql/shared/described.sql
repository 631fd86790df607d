${listing_cells},
moments AS (
    SELECT col_name, count(*) AS row_count, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
           stddev_pop(x) AS population_std, min(x) AS min_value, max(x) AS max_value,
           quantile_cont(x, 0.01) AS p1, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
           quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99,
           CASE WHEN n >= 3 THEN if(min_value = max_value, 0, skewness(x)) END AS skewness,
           CASE WHEN n >= 4 THEN if(min_value = max_value, 0, kurtosis(x)) END AS kurtosis,
           p25 - 1.5 * (p75 - p25) AS lower_fence, p75 + 1.5 * (p75 - p25) AS upper_fence
    FROM number_cells
    GROUP BY col_name
),
described AS (
    SELECT moments.*,
           count(*) FILTER (x < lower_fence OR x > upper_fence) AS outliers,
           count(*) FILTER (abs(x - mean) > 3 * population_std AND min_value < max_value) AS z_outliers
    FROM moments JOIN number_cells USING (col_name)
    GROUP BY ALL
)
