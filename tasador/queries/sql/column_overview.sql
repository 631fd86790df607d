WITH ${clean_listings},
filled AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM clean) ON COLUMNS(*) INTO NAME col_name VALUE n),
stored AS (
    SELECT column_name AS col_name, row_number() OVER ()::INT AS position,
           CASE WHEN column_type IN ('BIGINT', 'INTEGER', 'DOUBLE') THEN 'numeric'
                WHEN column_type = 'VARCHAR' THEN 'categorical' ELSE 'other' END AS role,
           (SELECT count(*) FROM listings) AS row_count
    FROM (DESCRIBE listings)
)
SELECT stored.*, row_count - n AS missing_count, 100 * missing_count / nullif(row_count, 0) AS missing_pct,
       2 * missing_count > row_count AS sparse
FROM stored JOIN filled USING (col_name)
