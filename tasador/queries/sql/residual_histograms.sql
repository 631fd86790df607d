WITH ${scores},
measured AS (
    SELECT model, dataset, 'residual' AS measure, e AS x FROM usable
    UNION ALL
    SELECT model, dataset, 'abs_error', abs(e) FROM usable
),
spans AS (
    SELECT model, dataset, measure, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
           max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM measured GROUP BY ALL
),
counts AS (
    SELECT model, dataset, measure, least(49, floor((x - lo) * 50 / (hi - lo))) AS bin, count(*) AS n
    FROM measured JOIN spans USING (model, dataset, measure)
    GROUP BY ALL
)
SELECT model, dataset, measure, bin::INT AS bin, lo + bin * (hi - lo) / 50 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 50 AS bin_high, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(50)) AS bin FROM spans) LEFT JOIN counts USING (model, dataset, measure, bin)
