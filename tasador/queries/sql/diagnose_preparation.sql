WITH ${trimmed_split},
survivors AS (
    SELECT 'raw' AS stage, if(md5('42:split:' || codigo) < '33333334', 'test', 'train') AS dataset FROM listings
    UNION ALL SELECT 'valid', dataset FROM valid
    UNION ALL SELECT 'area', dataset FROM by_area
    UNION ALL SELECT 'administracion', dataset FROM by_fee
    UNION ALL SELECT 'precio_m2', dataset FROM trimmed
),
stages AS (
    SELECT 'area' AS stage, b FROM area_bounds
    UNION ALL SELECT 'administracion', b FROM fee_bounds
    UNION ALL SELECT 'precio_m2', b FROM unit_bounds
    UNION ALL SELECT unnest(['raw', 'valid']), NULL
)
SELECT stage, count(*) FILTER (dataset = 'train') AS train_rows, count(*) FILTER (dataset = 'test') AS test_rows,
       b[1] AS lower_bound, b[2] AS upper_bound
FROM stages LEFT JOIN survivors USING (stage)
GROUP BY ALL
