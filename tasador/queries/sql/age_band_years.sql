WITH ages AS (
    SELECT codigo, antiguedad,
           CASE upper(antiguedad) WHEN 'EN CONSTRUCCION' THEN 0 WHEN 'ESTRENAR' THEN 0 WHEN 'MENOS DE 1 ANO' THEN 0.5
                WHEN 'ENTRE 0 Y 5 ANOS' THEN 2.5 WHEN 'ENTRE 1 Y 5 ANOS' THEN 3 WHEN 'ENTRE 5 Y 10 ANOS' THEN 7.5
                WHEN 'ENTRE 10 Y 20 ANOS' THEN 15 WHEN 'MAS DE 20 ANOS' THEN 25 END::DOUBLE AS age
    FROM listings
)
SELECT codigo, antiguedad, age IS NOT NULL AS mapped, coalesce(age, median(age) OVER ()) AS antiguedad_num FROM ages
