WITH ${described}
SELECT col_name, n, mean, std, min_value, p1, p25, p50, p75, p95, p99, max_value, skewness, kurtosis,
       100 * std / nullif(mean, 0) AS cv, p75 - p25 AS iqr, (abs(skewness) > 2) IS TRUE AS high_skew,
       (cv > 100) IS TRUE AS high_cv, 100 * outliers > 5 * row_count AS many_outliers
FROM described
