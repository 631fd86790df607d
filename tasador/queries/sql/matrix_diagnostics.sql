SELECT col_name, if(col_name = 'log_precio_venta', 'label', 'feature') AS role, count(*) AS row_count,
       count(*) - count(x) AS null_count, count(*) FILTER (isnan(x)) AS nan_count,
       count(*) FILTER (isinf(x)) AS inf_count, min(x) FILTER (isfinite(x)) AS min_value,
       max(x) FILTER (isfinite(x)) AS max_value, (min_value = max_value) IS TRUE AS zero_variance
FROM feature_rows UNPIVOT INCLUDE NULLS (x FOR col_name IN (${feature_names}, log_precio_venta))
GROUP BY col_name
