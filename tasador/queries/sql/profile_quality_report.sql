WITH ${column_profile},
judged AS (
    SELECT *, [issue FOR issue IN [if(missing_pct > 30, 'missing', NULL), if(outlier_pct > 10, 'outliers', NULL),
                                   if(abs(skewness) > 3, 'skewed', NULL), if(levels > 50, 'many_levels', NULL)]
               IF issue IS NOT NULL] AS issues
    FROM profile
)
SELECT *, CASE WHEN quality_score >= 7 THEN 'ALTA' WHEN quality_score >= 5 THEN 'MEDIA' ELSE 'BAJA' END AS grade
FROM (SELECT *, greatest(0, 10 - sum(len(issues)) OVER () / 2) AS quality_score FROM judged)
