WITH ${column_profile}
SELECT col_name,
       CASE WHEN missing_pct > 50 THEN 'drop' WHEN role = 'numeric' THEN 'impute_median' ELSE 'impute_mode'
       END AS action,
       missing_pct AS measure
FROM profile WHERE missing_pct > 5 AND (SELECT max(missing_pct) FROM profile) > 30
UNION ALL
SELECT col_name, 'log', abs(skewness)
FROM profile WHERE abs(skewness) > 2 AND (SELECT max(abs(skewness)) FROM profile) > 3
UNION ALL
SELECT col_name, 'winsorize', outlier_pct
FROM profile WHERE outlier_pct > 5 AND (SELECT max(outlier_pct) FROM profile) > 10
UNION ALL
SELECT col_name,
       CASE WHEN levels <= 10 THEN 'one_hot' WHEN levels <= 20 THEN 'target_encode' ELSE 'frequency_encode' END, levels
FROM profile WHERE role = 'categorical'
