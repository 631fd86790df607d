SELECT CASE WHEN column_type IN ('BIGINT', 'INTEGER', 'DOUBLE') THEN 'numeric'
            WHEN column_type = 'VARCHAR' THEN 'categorical' ELSE 'other' END AS role,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type) END AS data_type,
       (SELECT count(*) FROM listings) AS row_count, count(*)::INT AS column_count
FROM (DESCRIBE listings)
GROUP BY column_type
